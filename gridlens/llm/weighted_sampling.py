"""Document fingerprints by consistent weighted sampling.

Every word of a text is a term, weighted by how often it occurs.  For each sample and term
three random variates follow from the term alone, two of them gamma-distributed.  With a
term's weight they give a level and a value, and the term with the smallest value is drawn
at its level.  Two texts draw the same with a probability equal to their generalised
Jaccard similarity, the sum of smaller weights by the sum of greater ones.

Terms are rows, and drawing is an aggregation by minimum, so Spark compiles it, combines it
within tasks, and no text has to fit a single expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples of a fingerprint, up to 32; likeness has a standard error of at most 0.11.
SAMPLES = 24


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _term_weights(text: Column) -> Column:
    """Array of ``term`` (hash) and ``weight`` (count) of a text's words."""

    def runs(terms: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(terms)), lambda k: (k == 0) | (k == F.size(terms)) | (F.get(terms, k) != F.get(terms, k - 1)))
        return _bind(starts, lambda at: F.transform(
            F.slice(at, 1, F.size(at) - 1),
            lambda begin, k: F.struct(F.get(terms, begin).alias("term"), (F.get(at, k + 1) - begin).alias("weight"))))

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), _bind(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), runs))


def _draw(sample: int) -> str:
    """The drawn term of one sample: its value in the upper half of a number, term and level in the lower."""
    bits, more = f"xxhash64(term, {2 * sample})", f"xxhash64(term, {2 * sample + 1})"
    uniform = lambda source, shift: f"((shiftrightunsigned({source}, {shift}) & 4294967295) + 0.5D)"
    # two gamma variates of shape 2, each the logarithm of two uniform ones, and a uniform one
    scale = f"(44.3614195558365D - ln({uniform(bits, 0)} * {uniform(bits, 32)}))"
    choice = f"ln(44.3614195558365D - ln({uniform(more, 0)} * {uniform(more, 32)}))"
    offset = f"((shiftrightunsigned({bits} ^ {more}, 12) & 1048575) / 1048576D)"
    level = f"floor(log_weight / {scale} + {offset})"
    value = f"{choice} - {scale} * ({level} - {offset} + 1)"
    return f"min(shiftleft(cast(({value} + 1024D) * 1048576D as bigint), 32) | (((term & 4294967295L) + {level} * 2654435761L) & 4294967295L))"


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """The fingerprint of every distinct row of ``texts`` as column ``fingerprint``, an array of numbers.

    The column named by ``text`` is left out, the others stay.  Words are runs of
    characters other than ASCII white space, as written.  Equal texts have equal
    fingerprints; a text without words, or null, has an empty one.
    """
    keys = [name for name in texts.columns if name != text]
    terms = texts.select(*keys, F.explode_outer(_term_weights(F.col(text))).alias("entry"))
    terms = terms.select(*keys, F.col("entry.term").alias("term"), F.ln("entry.weight").alias("log_weight"))
    drawn = terms.groupBy(*keys).agg(*[F.expr(_draw(k)).alias(f"_{k}") for k in range(SAMPLES)])
    # 26 bits of the drawn term and level, and the sample's number
    samples = F.array(*[(F.shiftleft(F.col(f"_{k}").bitwiseAND(F.lit((1 << 26) - 1)), 5) + F.lit(k)).cast("int") for k in range(SAMPLES)])
    return drawn.select(*keys, F.when(F.col("_0").isNull(), F.array().cast("array<int>")).otherwise(samples).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples; 1 for two empty texts, 0 if only one is empty."""
    size = F.when(one.isNotNull() & other.isNotNull(), F.greatest(F.size(one), F.size(other)))
    return F.when(size == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / size)

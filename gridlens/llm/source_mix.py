"""Repeating and thinning documents so that sources reach target weights.

Tokens are summed per source and compared with the source's target; the quotient is
its repetition rate.  A document is taken as often as the rate's whole part says,
and once more with a probability equal to the fraction, drawn from a hash of the
document and a seed.  Several seeds are tried at once, and each source uses the one
that brings it nearest its target, so a rerun mixes alike and small sources come near
their targets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.ranking import exact_rank
from gridlens.functions.sizing import DEFAULT_BROADCAST_BYTES
from gridlens.session import ensure_checkpoint_dir

MAX_REPEATS = 3
#: Seeds that are compared for each source.
SEEDS = 64
#: Room for the numbers that go with a source's name.
ROW_BYTES = 100


def word_count(text):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the distinct ``source`` values, by code point and null last, repeating weights."""
    ranked = exact_rank(sources.select("source").distinct().withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", F.get(cycle, F.pmod("row_rank", F.lit(len(weights))).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total size among sources (``source, source_size, weight``) by weight.

    No target exceeds ``MAX_REPEATS`` times its source's size; what is cut off is
    shared again among the others.  Adds ``target``.
    """
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    most = F.col("source_size") * F.lit(float(MAX_REPEATS))
    level = 0.0
    while True:
        # each round fixes at least one more source at its most, or none and ends
        full = most <= F.col("weight") * F.lit(level)
        held, free = sizes.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        higher = (total - held) / free if free else level
        if higher <= level * (1 + 1e-12):
            return sizes.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        level = higher


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Add to every row how often the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source, weight``
    and defaults to ``cyclic_weights``.  Adds ``size`` (words), ``source_size``,
    ``target`` (words wanted from the row's source), ``copies`` and ``taken`` (words
    taken); columns of these names are replaced.  Null is a source like any other.
    A source of size 0 or without a weight has target 0.  Rows with equal
    ``doc_id``, text and source share one draw.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.drop(*added).withColumn("size", word_count(F.col("text")))
    document = F.xxhash64("doc_id", "text", F.lit(seed))
    drawn = docs.select("source", "size", document.alias("document")).checkpoint()
    sums = drawn.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    weights = cyclic_weights(sums) if weights is None else weights
    weights = weights.select(F.col("source").alias("weighted"), "weight")
    sizes = sums.join(weights, F.col("source").eqNullSafe(F.col("weighted")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes).select(F.col("source").alias("of_source"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction"))
    # what each source needs is small unless there are millions of them: documents then stay where they are
    names = sizes.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + ROW_BYTES), F.lit(0))).first()[0]
    shipped = F.broadcast if names <= DEFAULT_BROADCAST_BYTES else lambda rows: rows
    seeds = _nearest_seeds(drawn, shipped(targets)).checkpoint()
    mixed = docs.withColumn("_document", document).join(shipped(seeds), F.col("source").eqNullSafe(F.col("of_source")))
    return (
        mixed.withColumn("copies", (F.col("whole") + _extra(F.col("_document"), F.col("nearest"))).cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_document", "of_source", "whole", "fraction", "nearest")
    )


def _extra(document: Column, number: Column) -> Column:
    """1 if the draw of that number takes the document once more, else 0."""
    chance = F.shiftrightunsigned(F.xxhash64(document, number), 11) / F.lit(float(1 << 53))
    return (chance < F.col("fraction")).cast("int")


def _nearest_seeds(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target the number of the draw that comes nearest to it."""
    rows = drawn.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    taken = [F.sum(F.col("size") * (F.col("whole") + _extra(F.col("document"), F.lit(k)))) for k in range(SEEDS)]
    tried = rows.groupBy(*targets.columns).agg(F.array(*taken).alias("taken"))
    misses = F.transform("taken", lambda words, k: F.struct(F.abs(words - F.col("target")).alias("by"), k.alias("number")))
    return tried.select(*targets.columns, F.array_min(misses)["number"].alias("nearest"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy")

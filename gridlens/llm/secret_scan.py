"""Secrets in texts: known shapes, and random strings told by character models.

Known shapes are found by patterns.  Two first-order Markov models of characters,
one of random strings and one of ordinary words and identifiers, judge every other
long string by the ratio of its likelihoods.  The matches of the patterns are the
labelled samples of random strings, other words of the same texts those of ordinary
ones.  All steps are column expressions and aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind, pattern, group that must be long enough, its least length
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Training takes the strings of about this many distinct texts with secrets and as many without.
SAMPLE_TEXTS = 1000
#: Running values are built in blocks of this many elements, texts cut into pieces of as many characters.
BLOCK = 128
PIECE = 1024
#: Behind the end of any text.
LAST = (1 << 31) - 1
SMOOTHING = 0.5
#: A string is random if that is this many times (e^x) as likely as that it is ordinary.
MIN_LOG_RATIO = 10.0


SPANS = "array<struct<begin:int,rank:int,end:int,kind:string,found:string>>"


@dataclass(frozen=True)
class CharacterModels:
    """Log-ratio of random to ordinary for every pair of neighbouring characters."""

    ratios: tuple[float, ...]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _before_each(values: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For every element of an integer array, all elements before it combined (sums, greatest values).

    Appending to an array copies it.  The work is done in blocks, so that a text with very
    many matches does not take time by the square of their number.
    """
    first = F.lit(start)

    def scan(items: Column, so_far: Column) -> Column:
        grow = lambda done, item: F.concat(done, F.array(combine(F.element_at(done, -1), item)))
        return F.slice(F.aggregate(items, F.array(so_far), grow), F.lit(1), F.size(items))

    def by_blocks(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, first, lambda a, b: combine(a, b)))
        return _with(scan(whole, first), lambda starts: F.flatten(F.transform(blocks, lambda block, k: scan(block, F.get(starts, k)))))

    cut = lambda items: F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))
    return _with(values, lambda items: _with(cut(items), by_blocks))


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Array of ``begin, rank, end, kind, found`` of a pattern's matches, in code points."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    size = lambda part: F.length(part["ahead"]) + F.coalesce(F.length(part["found"]), F.lit(0))

    def spans(parts: Column) -> Column:
        begin = lambda part: part["at"] + F.length(part["part"]["ahead"])
        placed = F.arrays_zip(parts.alias("part"), _before_each(F.transform(parts, size), lambda a, b: a + b).alias("at"))
        fitting = F.filter(placed, lambda p: F.length(p["part"]["judged"]) >= least)
        return F.transform(fitting, lambda p: F.struct(
            begin(p).alias("begin"), F.lit(rank).alias("rank"), (begin(p) + F.length(p["part"]["found"])).alias("end"),
            F.lit(kind).alias("kind"), p["part"]["found"].alias("found")))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("ahead"), whole.alias("found"), judged.alias("judged"))
    return F.when(text.rlike(pattern), _with(parts, spans)).otherwise(F.array().cast(SPANS))


def known_secrets(text: Column) -> Column:
    """Spans of all known shapes, by start and then in the order of ``SHAPES``."""
    return F.array_sort(F.concat(*[_matches(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(SHAPES)]))


def train_models(docs: DataFrame) -> CharacterModels | None:
    """Learn both models from labelled strings of ``docs``; None if no text has a secret."""
    has_secret = F.lit(False)
    for _, pattern, _, _ in SHAPES:
        has_secret = has_secret | F.col("text").rlike(pattern)
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("order"))
    sizes = {r["random"]: r["texts"] for r in texts.groupBy(has_secret.alias("random")).agg(F.approx_count_distinct("order").alias("texts")).collect()}
    # a text is in the sample if its hash is low enough, so no task has to gather texts to choose from
    share = {random: min(1.0, SAMPLE_TEXTS / max(sizes.get(random, 0), 1)) for random in (True, False)}
    place = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    low = texts.where(place <= max(share.values())).withColumn("random", has_secret).where(place <= F.when(F.col("random"), share[True]).otherwise(share[False]))
    sample = low.groupBy("random", "order").agg(F.min("text").alias("text"))
    secrets = F.transform(known_secrets(F.col("text")), lambda s: s["found"])
    values = F.transform(secrets, lambda s: F.regexp_extract(s, r"([A-Za-z0-9+/_.=-]+)$", 1))
    values = F.transform(values, lambda s: F.regexp_replace(s, r"^(?i)(password|passwd|secret|token|api_?key)=", ""))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_.=-]{4,}"), F.lit(0))
    strings = sample.select("random", F.explode(F.when(F.col("random"), values).otherwise(words)).alias("string"))
    places = F.sequence(F.lit(1), F.length("string") - 1)
    pairs = strings.where(F.length("string") > 1).select("random", F.explode(F.transform(places, lambda k: F.substring(F.col("string"), k, F.lit(2)))).alias("pair"))
    counts: dict[tuple[bool, str], int] = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().toLocalIterator()}
    if not any(random for random, _ in counts):
        return None

    def chance(random: bool, first: str) -> list[float]:
        row = [counts.get((random, first + second), 0) + SMOOTHING for second in ALPHABET]
        return [value / sum(row) for value in row]

    return CharacterModels(tuple(math.log(a / b) for first in ALPHABET for a, b in zip(chance(True, first), chance(False, first), strict=True)))


def random_strings(text: Column, known: Column, models: CharacterModels) -> Column:
    """Spans of long strings outside ``known`` spans that are more likely random than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in models.ratios)), ",").cast("array<double>")
    code = lambda string, k: F.instr(F.lit(ALPHABET), F.substring(string, k, F.lit(1)))

    def log_ratio(string: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(string) - 1)
        return F.aggregate(places, F.lit(0.0), lambda total, k: total + F.get(table, (code(string, k) - 1) * len(ALPHABET) + code(string, k + 1) - 1))

    found = F.filter(_matches(text, "random", len(SHAPES), CANDIDATE, 0, 16), lambda s: log_ratio(s["found"]) >= MIN_LOG_RATIO)
    return F.when(F.size(known) == 0, found).otherwise(_with(found, lambda spans: F.when(F.size(spans) == 0, spans).otherwise(_apart(spans, known))))


def _apart(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap no ``known`` one.

    In order of their beginnings, a span is apart if all known ones before it have ended
    and the next known one begins behind it.
    """
    is_known = lambda s: s["rank"] < len(SHAPES)

    def select(ordered: Column) -> Column:
        ended = _before_each(F.transform(ordered, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)
        begins = F.transform(F.reverse(ordered), lambda s: F.when(is_known(s), s["begin"]).otherwise(LAST))
        following = F.reverse(_before_each(begins, F.least, LAST))
        rows = F.arrays_zip(ordered.alias("span"), ended.alias("ended"), following.alias("following"))
        free = F.filter(rows, lambda r: ~is_known(r["span"]) & (r["ended"] <= r["span"]["begin"]) & (r["following"] >= r["span"]["end"]))
        return F.transform(free, lambda r: r["span"])

    return _with(F.array_sort(F.concat(known, spans)), select)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known_spans`` and ``spans`` (known and random ones) to every row of ``docs``.

    Needs a ``text`` column; columns of the added names are replaced.  A span has
    ``begin, rank, end, kind`` in code points, the end exclusive, and the string ``found``.  A null text has no
    spans.  Without any known secret there is nothing to learn random strings from,
    and only known shapes are searched.
    """
    models = train_models(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.drop("known_spans", "spans").withColumn("known_spans", known_secrets(text))
    if models is None:
        return marked.withColumn("spans", F.col("known_spans"))
    return marked.withColumn("spans", F.array_sort(F.concat("known_spans", random_strings(text, F.col("known_spans"), models))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace all secrets in ``text`` by ``mark``; the other columns stay as they are."""
    columns = docs.columns
    found = find_secrets(docs)
    text = F.col("text")

    def clean(pieces: Column) -> Column:
        def between(begin: Column, end: Column) -> Column:
            first = F.floor(begin / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
            return F.substring(near, begin - first * PIECE + 1, end - begin)

        # the text's end closes the last stretch without a secret
        ends = F.concat(F.transform("spans", lambda s: F.struct(s["begin"].alias("begin"), s["end"].alias("end"), F.lit(mark).alias("mark"))),
                        F.array(F.struct(F.length(text).alias("begin"), F.length(text).alias("end"), F.lit("").alias("mark"))))
        rows = _with(ends, lambda e: F.arrays_zip(e.alias("span"), _before_each(F.transform(e, lambda s: s["end"]), F.greatest).alias("at")))
        kept = F.transform(rows, lambda r: F.when(
            r["span"]["begin"] >= r["at"], F.concat(between(r["at"], r["span"]["begin"]), r["span"]["mark"])).otherwise(""))
        return F.array_join(kept, "")

    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))
    return found.withColumn("text", F.when(F.size("spans") > 0, _with(pieces, clean)).otherwise(text)).select(*columns)

"""Shared steps of the near-duplicate operators: from candidate keys to verified groups.

An operator gives every distinct set of shingles a short sketch and some join keys; sets
that share a key are candidates.  Groups of copies are never expanded to pairs: equal sets
count once, every set is first verified against one other, and only sets that are then
still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.words import shingle_set, utf8_values

CELL_ROWS = 4096
#: Bits of a parity sketch.
FOLD_BITS = 512
#: Size of the bitmap of candidate ids that every task reading texts receives (2 MB).
BITMAP_BITS = 1 << 24

#: Whether sets can be similar enough, from the sizes and sketches of both.
Close = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """XOR of one bit per shingle; two sketches differ in at most as many bits as shingles that only one set holds."""
    odd = (np.bincount((shingles % np.uint64(FOLD_BITS)).astype(np.int64), minlength=FOLD_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def max_difference(size_sum, percent: int):
    """Most shingles that only one of two similar sets can hold, by their sizes' sum."""
    return size_sum * (100 - percent) // (100 + percent)


def within_bound(percent: int) -> Close:
    """Whether two sets' sizes and parity sketches allow the wanted similarity."""

    def close(n_a: np.ndarray, n_b: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64) <= max_difference(n_a + n_b, percent)

    return close


def sketch_table(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long binary sketches as the rows of one array."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1) if values else np.empty((0, 1), kind)


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``id`` is in ``ids`` (``id``), and few others.

    The ids are marked in a bitmap of fixed size.  With more ids than it has room for,
    more other rows pass, and nothing else changes.
    """
    place = F.xxhash64("id").bitwiseAND(F.lit(BITMAP_BITS - 1))
    marks = ids.select(place.alias("place")).selectExpr("shiftright(place, 6) as word", "shiftleft(1L, cast(place & 63 as int)) as bit")
    words = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    return rows.where("id is not null").where(marked(place))


def pairs_within_bound(pairs: DataFrame, sets: DataFrame, close: Close, kind: type) -> DataFrame:
    """The pairs ``a, b`` that sizes and sketches of their sets allow."""

    @F.arrow_udf("boolean")
    def allowed(n_a: pa.Array, n_b: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(close(n_a.to_numpy(), n_b.to_numpy(), sketch_table(one, kind), sketch_table(other, kind)))

    first, second = (sets.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return pairs.join(first, "a").join(second, "b").where(allowed("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b")


def verified_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by an exact comparison of ``texts`` (``id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        for batch in batches:
            keep = []
            for a, b in zip(utf8_values(batch.column("text_a")), utf8_values(batch.column("text_b")), strict=True):
                if a != last[0]:
                    last = (a, shingle_set(a, shingle_words))
                one, two = last[1], shingle_set(b, shingle_words)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    texts = rows_with_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct()


def linked_groups(sets: DataFrame, classes: DataFrame, met: DataFrame, texts: DataFrame, close: Close, kind: type, shingle_words: int, percent: int) -> DataFrame:
    """``node, component`` of all documents that link to another.

    ``sets`` has ``doc_id, set_key`` of all texts with words; ``classes`` one row per
    distinct set with ``set_key, id, n_shingles, sketch``, ``id`` being its smallest
    ``doc_id``; ``met`` has ``key, id, centre``, where ``centre`` is a smaller id with the
    same key; ``texts`` has ``id, text``.
    """
    # first one pair for every set: with the centre it meets most often
    first = met.groupBy("id", "centre").agg(F.count(F.lit(1)).alias("times")).groupBy("id").agg(F.max_by("centre", F.struct("times", -F.col("centre"))).alias("b"))
    groups = connected_components(verified_pairs(pairs_within_bound(first.select(F.col("id").alias("a"), "b"), classes, close, kind), texts, shingle_words, percent))

    # then the sets that share a key and are still apart
    more = verified_pairs(_still_apart(_mixed_keys(met, groups), classes, close, kind), texts, shingle_words, percent)
    copies = sets.join(classes.select("set_key", "id"), "set_key").where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    return connected_components(more.union(_star(groups)).union(copies))


def _star(groups: DataFrame) -> DataFrame:
    """Edges from every node to the smallest of its component."""
    return groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def _mixed_keys(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, id, component, rows`` of all sets whose key is shared by several components."""
    members = met.select("key", "id").union(met.select("key", F.col("centre").alias("id")).distinct())
    members = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("rows")).where("low != high")
    return members.join(mixed.select("key", "rows"), "key")


def _still_apart(members: DataFrame, classes: DataFrame, close: Close, kind: type) -> DataFrame:
    """Pairs that share a key, lie in different components and have close sketches."""
    chunks = F.ceil(F.col("rows") / CELL_ROWS)
    own = F.pmod(F.xxhash64("id"), chunks)
    cells = F.transform(F.sequence(F.lit(0), chunks - 1), lambda k: F.least(k, own) * chunks + F.greatest(k, own))
    rows = members.select("key", F.explode(cells).alias("cell"), "id", "component")
    return (
        rows.join(classes.drop("set_key"), "id").repartition("key", "cell").sortWithinPartitions("key", "cell")
        .mapInArrow(_close_pairs(close, kind), "a long, b long").distinct()
    )


def _close_pairs(close: Close, kind: type):
    """Pairs of sets of one cell, but of different components, that the sketches allow."""
    columns = ["key", "cell", "id", "component", "n_shingles", "sketch"]

    def found(table: pa.Table) -> pa.RecordBatch:
        key, cell, ids, component, size = (table.column(c).to_numpy() for c in columns[:5])
        sketch = sketch_table(table.column("sketch"), kind)
        left, right, at, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.arange(len(key)), 1
        while len(at):
            at = at[at + step < len(key)]
            at = at[(key[at] == key[at + step]) & (cell[at] == cell[at + step])]
            apart = component[at] != component[at + step]
            a, b = at[apart], at[apart] + step
            near = close(size[a], size[b], sketch[a], sketch[b])
            left.append(ids[a[near]])
            right.append(ids[b[near]])
            step += 1
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in chain(batches, repeat(None, 1)):
            if batch is None:
                if kept is not None:
                    yield found(kept)
                return
            table = pa.Table.from_batches([batch]).select(columns)
            kept = table if kept is None else pa.concat_tables([kept, table])
            key, cell = kept.column("key").to_numpy(), kept.column("cell").to_numpy()
            open_rows = np.flatnonzero((key != key[-1]) | (cell != cell[-1])) if len(key) else []
            whole = int(open_rows[-1]) + 1 if len(open_rows) else 0
            if whole:
                yield found(kept.slice(0, whole))
                kept = kept.slice(whole)

    return run

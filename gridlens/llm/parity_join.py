"""Near-duplicate groups by a join on parity sketches of word shingles.

A text is the set of its distinct word shingles.  Hashing every shingle to one
bit and combining by XOR gives a sketch in which two sets differ in at most as
many bits as they have shingles that only one of them holds.  Two sets of a
wanted similarity and known sizes can differ in at most D shingles, so of D + 1
sketch words at least one must be equal: an ordinary equi-join on sketch words
finds every candidate pair.  Sizes are banded, since D depends on them.  A sketch
word is wide, so that different texts hardly ever share one by chance, and is
never written out: the join takes the XOR of one code per set bit.  Words
with fewer than three shingles say too little to join on; short texts are cut
up several times with other hashes until every pair has at least 64 words to
meet in.  A pair at the threshold shares each with a chance of about a third,
so the chance to miss it altogether is below one in a billion.

Candidates are verified exactly, as described in ``linking``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.linking import linked_groups, max_difference, parity_sketch, within_bound
from gridlens.llm.words import mix, shingle_set, utf8_values
from gridlens.session import ensure_checkpoint_dir

MIN_SKETCH_WORDS = 64
MIN_SHINGLES = 3
WORD_BITS = 1 << 16


def _band_tops() -> np.ndarray:
    """Largest set size of each band; bands grow by about a third."""
    tops = [8]
    while tops[-1] < 1 << 40:
        tops.append(tops[-1] * 4 // 3 + 1)
    return np.array(tops)


_TOPS = _band_tops()
_BIT_CODES = mix(np.arange(1, WORD_BITS + 1, dtype=np.uint64))


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set: its sketch words in every band where a partner can be."""
    if not len(shingles):
        return np.empty(0, np.uint64)
    keys = [mix(np.array([np.bitwise_xor.reduce(shingles)]) + np.uint64(len(shingles)))]
    own = int(np.searchsorted(_TOPS, len(shingles)))
    for band in (own, own + 1):
        if band > own and len(shingles) * 100 < percent * (int(_TOPS[own]) + 1):
            break
        parts = int(max_difference(2 * int(_TOPS[band]), percent)) + 1
        if parts == 1:
            continue
        cuts = -(-MIN_SKETCH_WORDS // parts)
        salts = mix(np.arange(cuts, dtype=np.uint64) + np.uint64(band << 32 | 1))
        hashed = mix(shingles[:, None] ^ salts[None, :]) if cuts > 1 else mix(shingles ^ salts[0])[:, None]
        word = ((hashed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        word += np.arange(cuts, dtype=np.uint64) * np.uint64(parts)
        full, code = _word_codes(word.ravel(), _BIT_CODES[(hashed & np.uint64(WORD_BITS - 1)).ravel()])
        keys.append(mix(code ^ mix(full + np.uint64(band << 40))))
    return np.concatenate(keys)


def _word_codes(word: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sketch words with enough shingles, and the XOR of each one's codes."""
    order = np.argsort(word.astype(np.min_scalar_type(word.max())), kind="stable")
    word = word[order]
    starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    full = np.diff(starts, append=len(word)) >= MIN_SHINGLES
    return word[starts][full], np.bitwise_xor.reduceat(code[order], starts)[full]


def _sets(shingle_words: int):
    """Per text: size of its set, a 128-bit key of the set and a 512-bit parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, folds = [], [], []
            for text in utf8_values(batch.column("text")):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                sums = [shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)]
                keys.append(np.array(sums, np.uint64).tobytes())
                folds.append(parity_sketch(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(folds, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "sketch"])

    return run


def _keys(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in range(0, batch.num_rows, 500):
                part = batch.slice(rows, 500)
                keys = [sketch_keys(shingle_set(text, shingle_words), percent) for text in utf8_values(part.column("text"))]
                ids = np.repeat(part.column("id").to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], names=["key", "id"])

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included.  A text with fewer words than a shingle is one shingle.  A null or
    blank text has no shingles and no links.  Rows that share a ``doc_id`` are
    one document with the links of all its texts.  A row without a ``doc_id``
    joins nothing and has no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = docs.mapInArrow(_sets(shingle_words), "doc_id long, n_shingles long, set_key binary, sketch binary").checkpoint()

    filled = sets.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    distinct_texts = texts.join(classes.select("id").distinct(), "id", "left_semi")

    keys = distinct_texts.mapInArrow(_keys(shingle_words, min_percent), "key long, id long")
    so_far = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = keys.withColumn("centre", F.min("id").over(so_far)).where("centre != id").checkpoint()

    whole = linked_groups(filled, classes, met, texts, within_bound(min_percent), np.uint64, shingle_words, min_percent)
    out = sets.join(whole.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


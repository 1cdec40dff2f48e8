"""Training texts that hold exact, edited or paraphrased passages of test items.

Short runs of the test items' words are looked up in every text.  An edit breaks only
the few runs it touches, so a passage that is alike enough keeps a number of runs that
follows from the item's length.  Where a text has that many of an item's runs close
together, it is aligned with the item by the Smith-Waterman method, word by word.  No
run is left out for being common, so an item is found however often it leaked.

Test items are few beside the texts, but not assumed to be: they are taken in
blocks of bounded size, each of which is compared with all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import sequence_hashes, utf8_values, word_hashes

SEED_WORDS = 3
BLOCK_WORDS = 1_000_000
MISMATCH = GAP = 1


def local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in ``text``.

    A matching word counts 1; a mismatch and a word left out on either side cost 1.
    """
    best, at = 0, 0
    slope = GAP * np.arange(len(text) + 1)
    above = np.zeros(len(text) + 1, np.int64)
    for word in item:
        here = np.maximum(above - GAP, 0)
        here[1:] = np.maximum(here[1:], above[:-1] + np.where(text == word, 1, -MISMATCH))
        above = np.maximum.accumulate(here + slope) - slope  # words of the text left out
        if above.max() > best:
            best, at = int(above.max()), int(above.argmax())
    return best, at


def seed_length(size: int, min_similarity: float) -> tuple[int, int]:
    """Words per run for an item of ``size`` words, and how many runs any similar passage keeps.

    With m matching words and e edits, m - e is at least ``min_similarity * size``, and
    of the runs of q words at least m - (q - 1) * (e + 1) stay whole.
    """
    for length in range(min(SEED_WORDS, size), 1, -1):
        kept = math.ceil((2 - length) * size + (length - 1) * (min_similarity * size - 1) - 1e-9)
        if kept > 0:
            return length, kept
    return 1, max(1, math.ceil(min_similarity * size - 1e-9))


class _Seeds:
    """Word runs of a block of items, with a quick first test for whole texts."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_similarity: float):
        lengths = [seed_length(len(words), min_similarity) for _, words in items]
        self.least = np.array([kept for _, kept in lengths], np.int64)
        runs = [sequence_hashes(words, length) for (_, words), (length, _) in zip(items, lengths, strict=True)]
        self.key = np.concatenate([*runs, np.empty(0, np.uint64)])
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        self.place = np.concatenate([*[np.arange(len(r)) for r in runs], np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(self.key, kind="stable")
        self.key, self.item, self.place = self.key[order], self.item[order], self.place[order]
        self.distinct = np.unique(self.key)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.key >> np.uint64(44)] = True
        self.lengths = sorted({length for length, _ in lengths})

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text where a seed starts, and the seed's number; one for each item place with that seed."""
        places, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for length in self.lengths:
            found = sequence_hashes(words, length)
            at = np.flatnonzero(self.maybe[found >> np.uint64(44)])
            at = at[self.distinct[np.minimum(np.searchsorted(self.distinct, found[at]), len(self.distinct) - 1)] == found[at]] if len(self.distinct) else at[:0]
            places.append(at)
            keys.append(found[at])
        place, key = np.concatenate(places), np.concatenate(keys)
        low = np.searchsorted(self.key, key)
        count = np.searchsorted(self.key, key, side="right") - low
        return np.repeat(place, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items of which a text may hold a similar passage, with where the item would begin by each seed."""
        place, seed = self.hits(words)
        found, shared = np.unique(self.item[np.unique(seed)], return_counts=True)
        likely = found[shared >= self.least[found]]
        at = np.flatnonzero(np.isin(self.item[seed], likely))
        at = at[np.argsort(self.item[seed[at]], kind="stable")]
        for part in np.split(at, np.flatnonzero(np.diff(self.item[seed[at]])) + 1):
            if len(part):
                yield int(self.item[seed[part[0]]]), np.stack((place[part] - self.place[seed[part]], seed[part]))


def benchmark_leaks(docs: DataFrame, items: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of a document and a test item that it holds, whole or nearly so.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``items`` has ``item_id``
    (integer) and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``item_id``, ``similarity`` (best alignment score by the item's words, at least
    ``min_similarity``) and ``end_word``, the number of words up to the end of the
    best match.  Null and blank texts and items match nothing.  Repeated rows give
    repeated pairs; an item repeated under one ``item_id`` counts once.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    words = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 2
    blocks = int(words // BLOCK_WORDS) + 1
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        parsed = [(i, word_hashes(t)) for i, t in zip(rows.column("item_id").to_pylist(), utf8_values(rows.column("text")), strict=True)]
        found = _block_leaks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), [p for p in parsed if len(p[1])], min_similarity)
        out = found if out is None else out.unionByName(found)
    return out


def _block_leaks(docs: DataFrame, items: list[tuple[int, np.ndarray]], min_similarity: float) -> DataFrame:
    seeds = docs.sparkSession.sparkContext.broadcast(_Seeds(items, min_similarity))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = seeds.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_values(batch.column("text")), strict=True):
                found = word_hashes(text)
                for item, starts in index.passages(found):
                    item_id, wanted = items[item]
                    spans = _spans(*starts, len(wanted), index.least[item])
                    best = max((_aligned(wanted, found, low, high) for low, high in spans), key=lambda x: (x[0], -x[1]), default=(0, 0))
                    if best[0] >= min_similarity * len(wanted):
                        out.append((doc_id, item_id, best[0] / len(wanted), best[1]))
            columns = list(zip(*out, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)], names=["doc_id", "item_id", "similarity", "end_word"])

    return docs.mapInArrow(align, "doc_id long, item_id long, similarity double, end_word long")


def _aligned(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    score, end = local_alignment(item, text[low:high])
    return score, low + end


def _spans(begin: np.ndarray, seed: np.ndarray, size: int, least: int) -> list[tuple[int, int]]:
    """Ranges of a text around close beginnings of an item that have at least ``least`` of its seeds."""
    order = np.argsort(begin, kind="stable")
    begin, seed = begin[order], seed[order]
    low, high = np.maximum(begin - size // 2, 0), begin + size + size // 2
    edges = [0, *(np.flatnonzero(low[1:] > high[:-1]) + 1).tolist(), len(begin)]
    return [(int(low[a]), int(high[b - 1])) for a, b in zip(edges, edges[1:], strict=False) if b - a >= least and len(np.unique(seed[a:b])) >= least]

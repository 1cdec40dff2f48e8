"""Periodic runs: stretches of text that repeat the same words over and over.

A run with period ``q`` is a stretch in which words ``q`` apart are identical, at least
twice as long as ``q`` and not extendable on either side.  Any run of period ``p`` covers
two neighbouring points of the grid 0, p, 2p, ...; so the words at neighbouring grid points
are compared for every ``p``, about ``n log n`` comparisons, and where they agree the run is
found by extending both points as far as the text stays the same.

How far two places stay the same is answered without reading on: only suffixes that start
at places of a difference cover are sorted, a fifth of all.  Any two places reach sorted
ones after the same few words, which are compared one by one; the rest is a range minimum
over the common prefixes of sorted neighbours, looked up in a sparse table.

Texts are handled a few megabytes at a time, a longer text by itself, so one task needs
memory in proportion to its longest text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
CANDIDATES = 1 << 20

#: Every difference modulo ``CYCLE`` is the difference of two of these residues.
CYCLE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
_IN_COVER = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
#: For two residues the fewest steps after which both places lie in the cover.
_STEPS = np.array([[np.flatnonzero(_IN_COVER[a:a + CYCLE] & _IN_COVER[b:b + CYCLE])[0] for b in range(CYCLE)] for a in range(CYCLE)])


class CommonExtensions:
    """How many items from two places on are the same in a sequence of small numbers."""

    def __init__(self, items: np.ndarray):
        # the ends are all different, so that no comparison runs past them
        top = int(items.max(initial=0)) + 1
        self.length = len(items)
        self.items = np.concatenate((items, np.arange(top, top + 2 * CYCLE))).astype(np.int64)

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place of every cover suffix in their order, and a sparse table over common prefixes of neighbours."""
        starts = np.flatnonzero(np.isin(np.arange(self.length) % CYCLE, COVER))
        number = np.full(len(self.items) + 1, len(starts))
        number[starts] = np.arange(len(starts))

        # order by the first CYCLE items, several packed into one key, then by twice as many each time
        bits = int(self.items.max()).bit_length()
        width = 63 // bits
        keys = []
        for first in range(0, CYCLE, width):
            key = np.zeros(len(starts), np.int64)
            for k in range(first, min(first + width, CYCLE)):
                key = key << bits | self.items[starts + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        ranks = [self._ranks(order, keys)]
        step = CYCLE
        while ranks[-1][:-1].max(initial=0) + 1 < len(starts):
            later = ranks[-1][number[np.minimum(starts + step, len(self.items))]]
            order = np.lexsort((later, ranks[-1][:-1]))
            ranks.append(self._ranks(order, [ranks[-1][:-1], later]))
            step *= 2

        one, other = starts[order[:-1]], starts[order[1:]]
        common = np.zeros(len(one), np.int64)
        for level in reversed(range(len(ranks))):
            same = ranks[level][number[one + common]] == ranks[level][number[other + common]]
            common += same * (CYCLE << level)
        common = self._compare(one, other, common, common + CYCLE)
        table, span = [common], 1
        while 2 * span <= len(common):
            table.append(np.minimum(table[-1][:-span], table[-1][span:]))
            span *= 2
        place = np.empty(len(self.items), np.int64)
        place[starts[order]] = np.arange(len(starts))
        return place, table

    @staticmethod
    def _ranks(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
        """Rank of each suffix, equal for equal keys; a last rank of -1 stands for what lies behind the end."""
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.full(len(order) + 1, -1)
        ranks[order] = np.cumsum(new)
        return ranks

    def _compare(self, one: np.ndarray, other: np.ndarray, length: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Raise ``length`` item by item while both places stay the same, up to ``most``."""
        length, live = length.copy(), np.flatnonzero(length < most)
        while len(live):
            at = length[live]
            live = live[self.items[one[live] + at] == self.items[other[live] + at]]
            length[live] += 1
            live = live[length[live] < most[live]]
        return length

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different places the number of equal items from there on."""
        steps = _STEPS[one % CYCLE, other % CYCLE]
        length = self._compare(one, other, np.zeros(len(one), np.int64), steps)
        # places beyond the sequence have ended already
        far = np.flatnonzero((length == steps) & (np.maximum(one, other) + steps < self.length))
        if len(far):
            place, table = self._sorted
            a, b = place[one[far] + steps[far]], place[other[far] + steps[far]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                length[far[at]] += np.minimum(table[k][low[at]], table[k][high[at] - (1 << k)])
        return length


def find_runs(items: np.ndarray, longest: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of ``least`` or more items, by start and period.

    ``longest`` bounds the length of a run.
    """
    forward, backward = CommonExtensions(items), CommonExtensions(items[::-1])
    found, waiting, held = [np.empty((3, 0), np.int64)], [], 0

    def extend() -> None:
        at = np.concatenate([places for places, _ in waiting])
        period = np.repeat([p for _, p in waiting], [len(places) for places, _ in waiting])
        before = backward(len(items) - at, len(items) - at - period)
        same = before + forward(at, at + period)
        run = np.flatnonzero((same >= period) & (same + period >= least))
        runs = np.stack((at - before, same + period, period))[:, run]
        found[:] = [_distinct(np.concatenate((*found, runs), axis=1))]
        waiting.clear()

    for period in range(1, longest // 2 + 1):
        places = np.flatnonzero(items[:-period:period] == items[period::period]) * period
        if len(places):
            waiting.append((places, period))
            held += len(places)
        if held >= CANDIDATES:
            extend()
            held = 0
    if waiting:
        extend()
    start, length, period = found[0]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    return runs[:, np.concatenate(([True], (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)))] if runs.shape[1] else runs


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of about ``SLICE_BYTES`` of text; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    yield batch.slice(first)


def _describe(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch) if batch.num_rows else ():
            yield _runs_of_texts(part, least)


def _runs_of_texts(part: pa.RecordBatch, least: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), "").cast(pa.large_string()))
    owner, words = pc.list_parent_indices(split), split.flatten()
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), owner.filter(filled).to_numpy()
    counts = np.bincount(owner, minlength=part.num_rows)

    # texts in one sequence, each ended by an item of its own; word k of text t stands at k + t
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(counts) + np.arange(part.num_rows)
    items = np.empty(len(ids) + part.num_rows, np.int64)
    items[ends] = ids.max(initial=-1) + 1 + np.arange(part.num_rows)
    items[np.arange(len(ids)) + owner] = ids
    start, length, period = find_runs(items, int(counts.max()), least)

    text = np.searchsorted(ends, start)
    repeated = np.zeros(len(items) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = (np.cumsum(repeated)[:-1] == 0)[np.arange(len(ids)) + owner]
    offsets = lambda per_text: np.concatenate(([0], np.cumsum(per_text)))
    lists = pa.LargeListArray.from_arrays(offsets(np.bincount(owner[kept], minlength=part.num_rows)), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(start - (ends - counts)[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), pa.array(counts, pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets(np.bincount(text, minlength=part.num_rows)), pa.int32()), runs),
        pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
    ], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find every text's periodic runs of ``min_words`` or more words, and the text without their repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space, as written.  Returns per row ``doc_id``,
    ``n_words``, ``runs`` (``start`` as word number from 0, ``length`` and smallest
    ``period`` in words, by start and period) and ``collapsed``, the words joined by
    single spaces without those that a run contains after its first period.  A null,
    empty or blank text has no words and no runs, and collapses to an empty one.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        lambda batches: _describe(batches, min_words),
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

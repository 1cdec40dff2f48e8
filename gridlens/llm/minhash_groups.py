"""Near-duplicate groups by MinHash signatures, banding and exact verification.

A text is the set of its distinct word shingles.  Under each of ``MINIMA`` universal hash
functions two sets have the same minimum with a probability equal to their Jaccard
similarity.  The minima are cut into bands of ``BAND_ROWS``; sets that agree in a whole
band are candidates.  A pair at a similarity of 0.85 misses all 32 bands with a chance of
less than one in ten billion, at 0.8 of one in twenty million.

Signatures then reject most candidates, together with a parity sketch that is sharper for
short texts; the full sets decide on the rest, and links are
gathered into components by alternating large-star and small-star steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.linking import linked_groups, parity_sketch, within_bound
from gridlens.llm.words import mix, shingle_set, utf8_values
from gridlens.session import ensure_checkpoint_dir

MINIMA = 128
BAND_ROWS = 4
SLICE_SHINGLES = 1 << 16

_RANDOM = np.random.default_rng(12)
_FACTORS = _RANDOM.integers(0, 1 << 64, MINIMA, dtype=np.uint64) | np.uint64(1)
_ADDENDS = _RANDOM.integers(0, 1 << 64, MINIMA, dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``MINIMA`` hash minima for each of some sets that aren't empty."""
    if not sets:
        return np.empty((0, MINIMA), np.uint64)
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    hashed = np.empty_like(shingles)
    out = np.empty((MINIMA, len(sets)), np.uint64)
    for k in range(MINIMA):
        np.multiply(shingles, _FACTORS[k], out=hashed)
        np.add(hashed, _ADDENDS[k], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out.T


def band_keys(found: np.ndarray) -> np.ndarray:
    """One join key per signature and band."""
    bands = found.reshape(len(found), MINIMA // BAND_ROWS, BAND_ROWS)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def _sets(shingle_words: int):
    """Per text: size of its set, a 128-bit key of the set, 16 bits of each minimum with a parity sketch, and its band keys."""

    def finish(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        filled = [s for s in sets if len(s)]
        found = signatures(filled)
        sketches, keys = iter((found >> np.uint64(48)).astype(np.uint16)), iter(band_keys(found).view(np.int64))
        rows = [(len(s), np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(0xA5A5)).sum(dtype=np.uint64)]).tobytes(), next(sketches).tobytes() + parity_sketch(s).tobytes(), next(keys)) if len(s) else (0, None, None, None) for s in sets]
        size, key, sketch, bands = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(size, pa.int64()), pa.array(key, pa.binary()), pa.array(sketch, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_values(batch.column("text")), strict=True):
                ids.append(doc_id)
                sets.append(shingle_set(text, shingle_words))
                held += len(sets[-1])
                if held >= SLICE_SHINGLES:
                    yield finish(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield finish(ids, sets)

    return run


def _agree(percent: int):
    """Whether signatures, by six and a half standard deviations, and parity sketches allow the wanted similarity."""
    wanted = percent / 100
    least = MINIMA * wanted - 6.5 * math.sqrt(MINIMA * wanted * (1 - wanted))
    few_differ = within_bound(percent)

    def close(n_a: np.ndarray, n_b: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        near = few_differ(n_a, n_b, one[:, MINIMA:].copy().view(np.uint64), other[:, MINIMA:].copy().view(np.uint64))
        near[near] = (one[near, :MINIMA] == other[near, :MINIMA]).sum(axis=1) >= least
        return near

    return close


def minhash_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included, and ``kept``, whether that
    is the row's own.  A text with fewer words than a shingle is one shingle.  A null or
    blank text has no shingles and no links.  Rows that share a ``doc_id`` are one document
    with the links of all its texts.  A row without a ``doc_id`` joins nothing, has no
    component and is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = docs.mapInArrow(_sets(shingle_words), "doc_id long, n_shingles long, set_key binary, sketch binary, bands array<long>").checkpoint()

    filled = sets.where("doc_id is not null and n_shingles > 0")
    one = F.min_by(F.struct("n_shingles", "sketch", "bands"), "doc_id").alias("one")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), one).select("set_key", "id", "one.*").checkpoint()
    keys = classes.select("id", F.explode("bands").alias("key"))
    centres = keys.groupBy("key").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = keys.join(centres.drop("sets"), "key").where("centre != id").checkpoint()

    whole = linked_groups(filled.select("doc_id", "set_key"), classes.drop("bands"), met, docs.withColumnRenamed("doc_id", "id"), _agree(min_percent), np.uint16, shingle_words, min_percent)
    out = sets.select("doc_id", "n_shingles").join(whole.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))

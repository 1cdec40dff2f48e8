"""Removal of passages that repeat within or across documents.

A text is cut into sentences.  Every run of a few consecutive sentences is hashed
and compared across all documents; the first run of its kind stays, and sentences
that any later repetition covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import mix, range_hashes, utf8_values, word_spans
from gridlens.session import ensure_checkpoint_dir

_SENTENCE_MARKS = np.frombuffer(b".!?", np.uint8)
LONG_SENTENCE_WORDS = 20


def sentences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, the first word of each sentence, and each sentence's first byte.

    A sentence ends after ``.``, ``!`` or ``?`` at the end of a word, and with its
    line.  One of more than ``LONG_SENTENCE_WORDS`` words is cut further after
    words that their hash picks, so copies are cut alike wherever they stand, and
    after every ``LONG_SENTENCE_WORDS`` words.
    """
    words, starts, ends = word_spans(text)
    if not len(words):
        return words, starts, starts
    raw = np.frombuffer(text, np.uint8)
    last = np.isin(raw[ends - 1], _SENTENCE_MARKS)
    before_break = np.searchsorted(starts, np.flatnonzero(raw == 10)) - 1
    last[before_break[before_break >= 0]] = True
    last[-1] = True
    closing = np.flatnonzero(last)
    sizes = np.diff(closing, prepend=-1)
    place = np.arange(len(words)) - np.repeat(closing - sizes + 1, sizes)
    cut = (mix(words) % np.uint64(8) == 0) | (place % LONG_SENTENCE_WORDS == LONG_SENTENCE_WORDS - 1)
    last |= (np.repeat(sizes, sizes) > LONG_SENTENCE_WORDS) & cut
    first = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
    return words, first, starts[first]


def sentence_runs(words: np.ndarray, first: np.ndarray, run_sentences: int, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and last sentence of the shortest valid run ending at each sentence."""
    ends = np.append(first[1:], len(words))
    last = np.arange(len(first))
    by_words = np.searchsorted(first, ends - run_words, side="right") - 1
    start = np.minimum(last - run_sentences + 1, by_words)
    last = last[start >= 0]
    start = start[start >= 0]
    return range_hashes(words, first[start], ends[last]), start, last


def drop_repeated_passages(docs: DataFrame, run_sentences: int = 3, run_words: int = 12) -> DataFrame:
    """Remove sentences that lie in a repeated run of sentences, except in its first place.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  Runs
    have at least ``run_sentences`` sentences and ``run_words`` words.  The first
    place is the one with the smallest ``doc_id``, then the earliest.  Returns per
    row ``doc_id``, the remaining ``text``, ``n_sentences`` and ``removed`` (numbers
    of the removed sentences, from 0).  A null text stays null, and texts with
    fewer words than a run stay whole.  Rows with equal ``doc_id`` and text count
    as one document.  A row without ``doc_id`` stays whole and removes nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            for text in utf8_values(batch.column("text")):
                words, first, _ = sentences(text)
                key, _, last = sentence_runs(words, first, run_sentences, run_words)
                keys.append(key)
                places.append(last)
            if keys:
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids), pa.array(np.concatenate(places).astype(np.int32))], names=["key", "doc_id", "place"])

    found = docs.where("doc_id is not null").mapInArrow(runs, "key long, doc_id long, place int")
    here = F.struct("doc_id", "place")
    repeated = found.groupBy("key").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first != last").select("key", "first")
    repeated = repeated.checkpoint()  # a table of its own, so that Spark can split a run that very many texts share
    later = found.join(repeated, "key").where(here != F.col("first"))
    covered = later.groupBy("doc_id").agg(F.collect_set(F.struct("place", "key")).alias("runs"))

    @F.arrow_udf("text string, n_sentences int, removed array<int>")
    def keep(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for whole, value, marked in zip(texts, utf8_values(texts), repeats.to_pylist(), strict=True):
            words, first, at = sentences(value)
            gone = np.zeros(len(first), bool)
            if marked:
                keys, start, last = sentence_runs(words, first, run_sentences, run_words)
                wanted = {(m["place"], m["key"]) for m in marked}
                for key, a, b in zip(keys.view(np.int64).tolist(), start.tolist(), last.tolist(), strict=True):
                    if (b, key) in wanted:
                        gone[a:b + 1] = True
            bounds = np.append(at, len(value))
            kept = value[:bounds[0]] + b"".join(value[bounds[k]:bounds[k + 1]] for k in np.flatnonzero(~gone)) if gone.any() else value
            out.append({"text": kept.decode() if whole.is_valid else None, "n_sentences": len(first), "removed": np.flatnonzero(gone).tolist()})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_sentences", pa.int32()), ("removed", pa.list_(pa.int32()))]))

    result = docs.join(covered, "doc_id", "left").select("doc_id", keep("text", "runs").alias("kept"))
    return result.select("doc_id", "kept.*")

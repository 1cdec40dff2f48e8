"""Log-probabilities of texts under a backoff n-gram automaton.

Every word of the training texts is a state, as is the boundary of a text.  An arc leaves
a state for every counted word pair; any other word takes the state's failure arc to the
root, where each word has its own smoothed probability.  A state shares its probability
between its counts and the root's as if it had seen ``PRIOR`` more words drawn from the
root, so every state sums to one and a rare state leans on the root.

States and arcs grow with the corpus and are never gathered anywhere.  Counts lie in parts
by their hash.  Texts are dealt into chunks of a few million words; a chunk sends each part
the words and pairs that occur in it with their counts in its own training texts, as one
packed row, and gets back their counts in all of them in the same order.  It is then
traversed with that part of the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import mix, sequence_hashes, utf8_values, word_spans

PRIOR = 20.0
CHUNK_BYTES = 8_000_000

#: Stands for the end of a text and, as the state before its first word, for its start.
BOUNDARY = mix(np.array([2], np.uint64))
#: Set in the keys of words, not in those of pairs.
WORD_BIT = np.uint64(1 << 16)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts in one sequence, each text closed by its end, and where the ends are."""
    borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words, starts, _ = word_spans(b"\n".join(texts))
    ends = np.cumsum(np.diff(np.searchsorted(starts, borders)) + 1) - 1
    found = np.full(len(words) + len(texts), BOUNDARY[0])
    is_word = np.ones(len(found), bool)
    is_word[ends] = False
    found[is_word] = words
    return found, ends


def token_keys(found: np.ndarray) -> np.ndarray:
    """Keys of all tokens, then of the arcs to them; a text's first word follows an end."""
    return np.concatenate((found | WORD_BIT, sequence_hashes(np.concatenate((BOUNDARY, found)), 2) & ~WORD_BIT))


def _bytes_by_place(values: np.ndarray, size: int) -> bytes:
    """The lower bytes of numbers, all first ones first; slowly growing numbers then compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _numbers(packed: bytes, size: int) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(size, -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, :size] = parts.T
    return out.view("<u8").ravel()


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts sorted keys together by part, and the borders of the parts in it."""
    part = keys % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def _count(parts: int):
    """A chunk's words and pairs with their counts in its training texts, one row per part.

    Keys are sent without their lower 16 bits; the part tells those apart.
    """

    def run(chunk: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        found, ends = tokens(utf8_values(docs.column("text").combine_chunks()))
        learned = np.repeat(docs.column("learned").to_numpy(), np.diff(ends, prepend=-1))
        keys, at = np.unique(token_keys(found), return_inverse=True)
        counts = np.bincount(at[np.tile(learned, 2)], minlength=len(keys))
        order, borders = _by_part(keys, parts)
        rows = [order[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)]
        return pa.table({
            "part": pa.array(range(parts), pa.int64()), "chunk": pa.array([chunk[0].as_py()] * parts, pa.int64()),
            "keys": pa.array([_bytes_by_place(keys[row] >> np.uint64(16), 6) for row in rows], pa.binary()),
            "counts": pa.array([_bytes_by_place(counts[row], 5) for row in rows], pa.binary())})

    return run


def _sum(part: tuple[pa.Scalar, ...], sent: pa.Table) -> pa.Table:
    """The sums of a part's counts for every chunk, in its order, and how many words the part knows and has seen."""
    keys, counts = ([_numbers(packed, size) for packed in sent.column(name).to_pylist()] for name, size in (("keys", 6), ("counts", 5)))
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, np.concatenate(counts), len(known)).astype(np.uint64)
    words = sums[(known & np.uint64(1)) == 1]
    answers = np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "chunk": sent.column("chunk"), "part": sent.column("part"), "counts": pa.array([_bytes_by_place(answer, 5) for answer in answers], pa.binary()),
        "distinct": pa.array([np.count_nonzero(words)] * len(keys), pa.int64()), "total": pa.array([int(words.sum())] * len(keys), pa.int64())})


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``training``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``training``
    has ``text``, or is the condition on ``docs`` for a text to be learned from, which
    moves those texts once instead of twice.  A text's tokens are its words, A-Z as
    a-z, and one end; a null or blank text is one end.  Returns, per row of ``docs``,
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability with each token by itself, 0.1 added to all
    counts) and ``score`` (log10 probability under the automaton).  With empty
    training data all tokens are unknown and both scores are 0.
    """
    if isinstance(training, Column):
        texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    else:
        texts = docs.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("scored")).union(
            training.select(F.monotonically_increasing_id(), "text", F.lit(True), F.lit(False)))
    size = texts.agg(F.sum(F.octet_length("text") + F.lit(1).cast("long"))).first()[0] or 0
    chunks = parts = int(size // CHUNK_BYTES) + 1
    # both uses of the dealt texts read one shuffle, as long as they take the same columns
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))).repartition(chunks, "chunk").groupBy("chunk")
    sent = dealt.applyInArrow(_count(parts), "part long, chunk long, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_sum, "chunk long, part long, counts binary, distinct long, total long")
    return dealt.cogroup(answers.groupBy("chunk")).applyInArrow(
        _scorer(parts), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scorer(parts: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        distinct, total = (sum(answers.column(name).to_pylist()) for name in ("distinct", "total"))
        found, ends = tokens(utf8_values(docs.column("text").combine_chunks()))
        known, at = np.unique(token_keys(found), return_inverse=True)
        counts = np.zeros(len(known))
        order, borders = _by_part(known, parts)
        for part, packed in zip(answers.column("part").to_pylist(), answers.column("counts").to_pylist(), strict=True):
            counts[order[borders[part]:borders[part + 1]]] = _numbers(packed, 5)

        seen, taken = np.split(counts[at], 2)
        alone = (seen + 0.1) / (total + 0.1 * (distinct + 1))
        # the state before a text's first word is the end of a text
        before = np.concatenate((seen[ends[:1]], seen[:-1]))
        chance = (taken + PRIOR * alone) / (before + PRIOR)
        starts = np.concatenate(([0], ends + 1))[:len(ends)]
        per_text = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        return pa.table({
            "doc_id": docs.column("doc_id").cast(pa.int64()), "n_tokens": pa.array(ends - starts + 1), "n_known": pa.array(per_text((seen > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(ends), total)), "base_score": pa.array(per_text(np.log10(alone))), "score": pa.array(per_text(np.log10(chance))),
        }).filter(docs.column("scored"))

    return run

"""Alignment of two tokenizers over the same texts, and how common each link is.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, the text is cut
into groups, and all tokens of one group are linked with each other.

The token ends of all texts of a batch are merged in lockstep: a vector of states holds a
place in either token list for every text, and each step links the tokens at both places
and moves on the one that ends first, or both at a cut.  Texts that are done leave the
vector.  Long texts enter as several stretches, since a merge can start at any byte.

How many texts hold a link counts over the whole corpus.  Counts are combined before they
are shuffled, and texts get those they need in chunks of bounded size, so nothing that
grows with the corpus is held in one place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

SLICE_CHARS = 2_000_000
STRETCH_BYTES = 4096
#: A task forgets its encoded words when there are more.
TABLE_WORDS = 1_000_000
#: Distinct links that one chunk of texts asks for, at most and apart from a last text's.
CHUNK_LINKS = 2_000_000
SPACE = "▁"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@cache
def _tokenizers(byte_level: str, pieces: str):
    """Both encoders with the bytes of all their tokens, loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(byte_level)
    one.encode_special_tokens = True
    code, special = _byte_level_bytes(), one.get_added_tokens_decoder()
    bytes_of_one = [b""] * one.get_vocab_size()
    for token, number in one.get_vocab().items():
        bytes_of_one[number] = token.encode() if number in special else bytes(code[c] for c in token)

    other = SentencePieceProcessor(model_file=pieces)
    names = [other.id_to_piece(k) for k in range(other.get_piece_size())]
    bytes_of_other = [bytes([int(name[3:5], 16)]) if other.is_byte(k) else b"" if other.is_control(k) or other.is_unknown(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)]
    if any(re.search(r"\S ", token.decode(errors="replace")) for token in (*bytes_of_one, *bytes_of_other)):
        raise ValueError("a vocabulary has tokens that go on from a word to a space")
    return one, other, bytes_of_one, bytes_of_other


def merge_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of two lists that overlap; both hold ascending ends and the same last one.

    Returns the links as numbers of tokens in either list, in order, and whether both
    tokens of a link end there.
    """
    if not len(one):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    borders = np.unique(np.append(np.arange(0, one[-1], STRETCH_BYTES), one[-1]))
    # a stretch begins with the tokens that end behind its border
    a, b = np.searchsorted(one, borders[:-1], "right"), np.searchsorted(other, borders[:-1], "right")
    stop = borders[1:]
    links_a, links_b, cuts = [], [], []
    while len(a):
        end_a, end_b = one[a], other[b]
        end = np.minimum(end_a, end_b)
        links_a.append(a)
        links_b.append(b)
        cuts.append(end_a == end_b)
        a, b = a + (end_a == end), b + (end_b == end)
        open_ = end < stop
        # what lies over a border is linked by the next stretch
        links_a[-1], links_b[-1], cuts[-1] = links_a[-1][end <= stop], links_b[-1][end <= stop], cuts[-1][end <= stop]
        a, b, stop = a[open_], b[open_], stop[open_]
    a, b, cut = np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)
    order = np.argsort(a + b)
    return a[order], b[order], cut[order]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def group_links(a: np.ndarray, b: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, ...]:
    """All links within groups, from those of overlapping tokens.

    Returns both sides of the links, and the first token of each group on either side
    followed by the number of all tokens.
    """
    last = np.flatnonzero(cut)
    first_a, first_b = np.append(0, a[last] + 1), np.append(0, b[last] + 1)
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    overlaps = np.diff(last, prepend=-1)
    # only groups of several tokens on both sides have links between tokens that don't overlap
    wide = size_a * size_b > overlaps
    plain = np.repeat(~wide, overlaps)
    tokens = _ranges(first_a[:-1][wide], size_a[wide])
    times, start = np.repeat(size_b[wide], size_a[wide]), np.repeat(first_b[:-1][wide], size_a[wide])
    return np.concatenate((a[plain], np.repeat(tokens, times))), np.concatenate((b[plain], _ranges(start, times))), first_a, first_b


def _group_lists(ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, texts: np.ndarray, digits: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for every text, whose groups begin at ``texts``."""
    groups_a, groups_b = np.repeat(np.arange(len(first_a) - 1), np.diff(first_a)), np.repeat(np.arange(len(first_b) - 1), np.diff(first_b))
    parts = np.empty(2 * (len(ids_a) + len(ids_b)), object)
    at_a, at_b = 2 * (np.arange(len(ids_a)) + first_b[groups_a]), 2 * (np.arange(len(ids_b)) + first_a[groups_b + 1])
    parts[at_a], parts[at_b] = digits[ids_a], digits[ids_b]
    parts[at_a + 1], parts[at_b + 1] = ",", ","
    parts[at_a[first_a[1:] - 1] + 1], parts[at_b[first_b[1:] - 1] + 1] = "|", ";"
    borders = 2 * (first_a + first_b)[texts]
    return ["".join(parts[start:max(start, end - 1)]) for start, end in zip(borders[:-1], borders[1:], strict=True)]


class WordTable:
    """Token ids of words under both tokenizers; every word is encoded once.

    Neither tokenizer has a token that goes on from a word to a space, so both treat what
    lies between single spaces by itself.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.files = byte_level, pieces
        self.one, self.other, self.bytes_of_one, self.bytes_of_other = _tokenizers(byte_level, pieces)
        self.numbers: dict[str, int] = {}
        self.whole = np.empty(0, bool)
        self.counts = [np.empty(0, np.int64), np.empty(0, np.int64)]
        self.ids = [np.empty(0, np.int64), np.empty(0, np.int64)]

    def _add(self, words: list[str]) -> None:
        ids_a = [found.ids for found in self.one.encode_batch([" " + word for word in words], add_special_tokens=False)]
        ids_b = self.other.encode(words, num_threads=1)
        join_a, join_b = self.bytes_of_one.__getitem__, self.bytes_of_other.__getitem__
        same = [b"".join(map(join_a, a)) == b"".join(map(join_b, b)) == b" " + word.encode() for word, a, b in zip(words, ids_a, ids_b, strict=True)]
        self.whole = np.concatenate((self.whole, np.array(same, bool)))
        for side, ids in enumerate((ids_a, ids_b)):
            self.counts[side] = np.concatenate((self.counts[side], np.fromiter(map(len, ids), np.int64, len(ids))))
            self.ids[side] = np.concatenate((self.ids[side], np.fromiter(chain.from_iterable(ids), np.int64)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """The texts' token ids and numbers of tokens, first by one tokenizer and then by the other."""
        if len(self.numbers) > TABLE_WORDS:
            self.__init__(*self.files)
        numbers, before = self.numbers, len(self.numbers)
        cut = [np.array([numbers.setdefault(word, len(numbers)) for word in SINGLE_SPACE.split(text)] if text else [], np.int64) for text in texts]
        if len(numbers) > before:
            self._add(list(islice(numbers, before, None)))
        cut = [found if self.whole[found].all() else found[:0] for found in cut]
        words, text_of, out = np.concatenate(cut), np.repeat(np.arange(len(texts)), [len(found) for found in cut]), []
        for counts, ids in zip(self.counts, self.ids, strict=True):
            out += [ids[_ranges((np.cumsum(counts) - counts)[words], counts[words])], np.bincount(text_of, counts[words], len(texts)).astype(np.int64)]
        return tuple(out)


def _align(byte_level: str, pieces: str):
    def aligned(table: WordTable, ids: list, texts: list[str | None]) -> pa.RecordBatch:
        a, n_a, b, n_b = table.encode(texts)
        bytes_of_one, bytes_of_other = table.bytes_of_one, table.bytes_of_other
        digits = np.array([str(k) for k in range(max(len(bytes_of_one), len(bytes_of_other)))], object)
        size_a, size_b = (np.array([len(x) for x in every]) for every in (bytes_of_one, bytes_of_other))
        link_a, link_b, first_a, first_b = group_links(*merge_ends(np.cumsum(size_a[a]), np.cumsum(size_b[b])))

        rows = np.arange(len(ids) + 1)
        row_of_token = np.repeat(rows[:-1], n_a)
        groups = np.searchsorted(first_a, np.append(0, np.cumsum(n_a)))  # each text's first group
        row = row_of_token[link_a]
        keys, times = np.unique(row << 40 | a[link_a] << 20 | b[link_b], return_counts=True)
        offsets = np.searchsorted(keys >> 40, rows).astype(np.int32)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (keys & ((1 << 40) - 1), times.astype(np.int32))]
        return pa.RecordBatch.from_arrays([
            pa.array(ids), pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups)), pa.array(np.bincount(row, minlength=len(ids))),
            pa.array(_group_lists(a, b, first_a, first_b, groups, digits), pa.string()), *lists,
        ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(byte_level, pieces)
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text)
                held += len(text or "")
                if held >= SLICE_CHARS:
                    yield aligned(table, ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield aligned(table, ids, texts)

    return run


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokenize every text with two tokenizers and link their tokens.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``byte_level`` is the file of a byte-level tokenizer, which encodes the text behind a
    space, ``pieces`` that of a sentence-piece model, which adds the space itself.  Returns
    per row ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``
    (token ids as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (every distinct pair of linked ids, the
    first times 2**20 plus the second) and how many ``times`` each is linked.  A null or empty text,
    or one that a tokenizer does not give back byte by byte, has no tokens.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _align(byte_level, pieces), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def _distinct_pairs(by_chunk: bool):
    """How many texts hold each pair, per task or chunk, in pieces of a few million links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, keys, counts = None, np.empty(0, np.int64), np.empty(0, np.int64)

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), chunk or 0)), pa.array(keys), pa.array(counts)], names=["chunk", "pair", "texts"])

        for batch in batches:
            pairs, offsets = batch.column("pairs").values.to_numpy(), batch.column("pairs").offsets.to_numpy()
            chunks = batch.column("chunk").to_numpy() if by_chunk else np.zeros(batch.num_rows, np.int64)
            borders = np.concatenate(([0], np.flatnonzero(np.diff(chunks)) + 1, [batch.num_rows])) if batch.num_rows else [0]
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if chunk is not None and (chunks[start] != chunk or len(keys) > CHUNK_LINKS):
                    yield flush()
                    keys, counts = keys[:0], counts[:0]
                chunk = int(chunks[start])
                new, texts = np.unique(pairs[offsets[start]:offsets[end]], return_counts=True)
                keys, at = np.unique(np.concatenate((keys, new)), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, texts)), len(keys)).astype(np.int64)
        if len(keys):
            yield flush()

    return run


def _look_up(links: pa.Table, known: pa.Table) -> pa.Table:
    """Per text of a chunk the links that are most common for their first token, and the sum of counts."""
    order = np.argsort(known.column("pair").to_numpy())
    pair, texts, best = (known.column(c).to_numpy(zero_copy_only=False)[order] for c in ("pair", "texts", "best"))
    n_best, total = [], []
    for pairs, times in zip(*([row.values.to_numpy() for row in links.column(c).combine_chunks()] for c in ("pairs", "times")), strict=True):
        at = np.searchsorted(pair, pairs)
        n_best.append(int(times[best[at]].sum()))
        total.append(int((times * texts[at]).sum()))
    return pa.table({"row": links.column("row"), "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(total, pa.int64())})


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by how common they are among all texts of ``aligned``.

    A pair's count is the number of texts that hold it.  ``n_best`` counts a text's links
    whose count is the highest of their first token, ties included, and ``count_sum`` adds
    up the counts of all its links.  The other columns stay.
    """
    ensure_checkpoint_dir(aligned.sparkSession)
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = aligned.agg(F.sum(F.size("pairs"))).first()[0] or 0
    chunks = int(total // CHUNK_LINKS) + 1
    asked = "chunk long, pair long, texts long"
    counts = aligned.select("pairs").mapInArrow(_distinct_pairs(False), asked).groupBy("pair").agg(F.sum("texts").alias("texts")).checkpoint()
    most = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("texts").alias("most"))
    known = counts.withColumn("a", F.shiftright("pair", 20)).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))

    filled = aligned.where("n_links > 0").select("row", "pairs", "times", F.pmod(F.xxhash64("row"), F.lit(chunks)).alias("chunk"))
    dealt = filled.repartition(chunks, "chunk").sortWithinPartitions("chunk")
    wanted = dealt.mapInArrow(_distinct_pairs(True), asked).select("chunk", "pair").join(known, "pair")
    found = dealt.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(_look_up, "row long, n_best long, count_sum long")
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(found, "row", "left").drop("row").withColumns(
        {name: F.coalesce(name, zero) for name in ("n_best", "count_sum")})

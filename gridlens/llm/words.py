"""Words and word sequences of whole texts as 64-bit hashes, in numpy.

A word is a run of bytes outside the ASCII white space 0x09-0x0D and 0x20;
A-Z count as a-z.  Texts are hashed in pieces of about a megabyte, so memory
does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, PIECE_BYTES + 1)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text at white space into pieces of about ``PIECE_BYTES``."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        window = np.frombuffer(text, np.uint8, PIECE_BYTES, start)
        spaces = np.flatnonzero(_IS_SPACE[window])
        if not len(spaces):  # one word longer than a piece
            head = text[start:].split(None, 1)[0]
            yield head
            start += len(head)
            continue
        yield text[start:start + int(spaces[-1]) + 1]
        start += int(spaces[-1]) + 1
    yield text[start:]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end (exclusive) of every word of a text, in order."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    offset = 0
    for piece in _pieces(text.lower()):
        raw = np.frombuffer(piece, np.uint8)
        edges = np.diff(np.concatenate(([True], _IS_SPACE[raw], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        if len(starts):
            found.append((range_hashes(_BYTE_VALUES[raw], starts, ends), starts + offset, ends + offset))
        offset += len(piece)
    hashes, starts, ends = (np.concatenate(part) for part in zip(*found, strict=True))
    return hashes, starts, ends


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a text, in order."""
    return word_spans(text)[0]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range of a sequence; equal ranges have equal hashes, wherever they lie."""
    if len(values) > len(_POWERS):
        powers, inverse = _powers(_BASE, len(values)), _powers(pow(_BASE, -1, 1 << 64), len(values))
    else:
        powers, inverse = _POWERS[:len(values)], _INVERSE_POWERS
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words, in order; empty if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mix(total)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct shingles of ``length`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(sequence_hashes(words, min(length, len(words)))) if len(words) else words

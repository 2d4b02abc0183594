"""Words of whole texts, as numpy arrays over Arrow string columns.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
GAPS = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: list[bytes], most_bytes: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``most_bytes`` together, one text at least."""
    start = held = 0
    for k, text in enumerate(texts):
        if k > start and held + len(text) > most_bytes:
            yield start, k
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of a string column in UTF-8; null counts as the empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the number of words before each text.

    The second array has one entry more than there are texts.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b" ".join(texts) + b" " * 9, np.uint8)
    word = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    before = np.searchsorted(starts, text_starts)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    size = ends - starts
    h = size.astype(np.uint64) * _ODD
    rows = np.arange(len(starts))
    at = 0
    while len(rows):
        part = eight[starts[rows] + at] & _LOW_BYTES[np.minimum(size[rows] - at, 8)]
        h[rows] = mixed((h[rows] ^ part) * _ODD)
        at += 8
        rows = rows[size[rows] > at]
    return h, before


def window_hashes(words: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` words that lie within one text, and the word each starts at."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _ODD + words[k : k + n]
        total ^= total >> np.uint64(29)
    ends = np.repeat(before[1:], np.diff(before))  # of the text that each word belongs to
    starts = np.flatnonzero(np.arange(n) + length <= ends[:n])
    return mixed(total[starts]), starts

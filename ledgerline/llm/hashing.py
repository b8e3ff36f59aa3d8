"""Polynomial hashes of byte spans and word shingles, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_LOW = 1 << 12
_WINDOW = 8  # bytes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base % 2**64] * (count - 1), np.uint64))


# B**i is looked up as B**(i % _LOW) * B**(i - i % _LOW); likewise for the inverse of B.
_TABLES = {base: (_powers(base, _LOW), _powers(pow(base, _LOW, 2**64), 1 << 19))
           for base in (_BASE, pow(_BASE, -1, 2**64))}


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    low, high = _TABLES[base]
    return low[exponents & (_LOW - 1)] * high[exponents >> 12]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    values = np.array(values)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class SpanHashes:
    """Hashes of any spans of ``data`` (up to 2 GB) in constant time each.

    Every window of eight bytes is scrambled to a number; the hash of a span is a
    polynomial of those within it.  It is the difference of two prefix sums, brought
    to a common power of the base, so equal bytes have equal hashes anywhere.
    Without the windows, a polynomial modulo 2**64 would give some different texts one
    hash, whatever the base.  Spans shorter than a window are hashed as they are,
    which never makes two of them equal.
    """

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) + _WINDOW, np.uint8)
        padded[:len(data)] = data
        self.windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        low, high = _TABLES[_BASE]
        steps = (high[:-(-len(data) // _LOW), None] * low[None, :]).ravel()[:len(data)]
        steps *= mix(self.windows[:-1])
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(steps, out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span from ``starts`` to ``ends`` (exclusive)."""
        last = np.maximum(ends - (_WINDOW - 1), starts)
        found = (self.prefix[last] - self.prefix[starts]) * _power(pow(_BASE, -1, 2**64), starts)
        short = np.flatnonzero(last == starts)
        if len(short):
            size = (ends - starts)[short].astype(np.uint64)
            bits = np.uint64(8) * size
            found[short] = (self.windows[starts[short]] & ((np.uint64(1) << bits) - np.uint64(1))) | size << np.uint64(56)
        return mix(found)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each starts (with the end last)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as hashes, ascending, and where each text's start.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer than ``words`` words has all of them as its one
    shingle; one without words has none.
    """
    data, starts = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True  # a word ends where its text does
    begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    word = SpanHashes(data).of(begins, ends)
    bounds = np.searchsorted(begins, starts)
    sizes = np.diff(bounds)

    factors = _powers(0xC2B2AE3D27D4EB4F, words + 1)[1:]
    shingle = np.zeros(len(word), np.uint64)
    for i, factor in enumerate(factors):
        # Words of the next text only get into shingles that are left out below.
        shingle[:len(word) - i] += word[i:] * factor
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) - bounds[text]
    kept = place <= sizes[text] - words
    for short in np.flatnonzero((sizes > 0) & (sizes < words)):
        at, size = bounds[short], sizes[short]
        shingle[at] = (word[at:at + size] * factors[:size]).sum(dtype=np.uint64) + np.uint64(size)
        kept[at] = True
    shingle, text = mix(shingle[kept]), text[kept]
    bounds = np.searchsorted(text, np.arange(len(sizes) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingle[a:b].sort()
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))

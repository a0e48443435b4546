"""Words of many texts at once, as numpy arrays over the Arrow buffers of a text column.

A word is a run of characters other than space and the control characters
9 to 13. These are single bytes in UTF-8, so words are found in the encoded
text without decoding it. Each word gets a 64-bit hash, the same in every
process, and hashes of word runs (n-grams) are built from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are handled in slices of about this many bytes, to bound memory.
SLICE_BYTES = 2 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
_LONG_WORD = 64


@dataclass
class Words:
    """Words of ``n_texts`` texts in order; positions are bytes in ``data``."""

    data: np.ndarray
    bounds: np.ndarray  # where each text starts, and the end of the last
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # which text a word belongs to

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = self.end - self.start
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        out = mix(size.astype(np.uint64))
        left = np.flatnonzero(size <= _LONG_WORD)
        at = 0
        while len(left):
            part = lanes[self.start[left] + at] & _MASKS[np.minimum(size[left] - at, 8)]
            out[left] = mix(out[left] ^ part)
            at += 8
            left = left[size[left] > at]
        for i in np.flatnonzero(size > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]])
        return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring hashes (shorter by n - 1)."""
    count = max(len(hashes) - n + 1, 0)
    out = hashes[:count].copy()
    for k in range(1, n):
        out = mix(out) + hashes[k : k + count]
    return mix(out)


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Cut a text column into (first row, next row, texts) of about ``size`` bytes; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, after, texts[first:after]
        first = after


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a slice from ``slices``; ``lower`` turns A-Z into a-z first."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _BREAK[data]
    word = ~gap[1:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(word & (gap[:-2] | cut[:-1]))
    end = np.flatnonzero(word & (gap[2:] | cut[1:])) + 1
    return Words(data, bounds, start, end, np.searchsorted(bounds, start, "right") - 1)

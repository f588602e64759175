"""Word codes of a text as numpy arrays.

A word is a run of letters and digits (any character outside ASCII counts as
a letter), compared in lower case. Each word becomes a 64-bit code from a
polynomial hash over its bytes, worked out for all words of a text at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that each bit depends on all others."""
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX
    return codes ^ (codes >> np.uint64(27))


def span_codes(block: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code for the bytes of each span of a block of at most ``BLOCK``
    bytes; equal bytes have equal codes wherever they stand."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((block + np.uint64(1)) * _UP[: len(block)], dtype=np.uint64)))
    return mix((total[end] - total[begin]) * _DOWN[begin])


def word_codes(text: str | None) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The code and the first byte of each word, and the text's lower-case
    bytes in which these offsets hold. Long texts are read block by block."""
    data = (text or "").lower().encode()
    codes, starts, at = [], [], 0
    while at < len(data):
        block = np.frombuffer(data, dtype=np.uint8, offset=at, count=min(BLOCK, len(data) - at))
        inside = _IN_WORD[block]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        begin, end = edges[::2], edges[1::2]
        size = len(block)
        if at + size < len(data) and len(end) and end[-1] == size and begin[-1] > 0:
            # The last word may go on in the next block.
            size, begin, end = int(begin[-1]), begin[:-1], end[:-1]
        codes.append(span_codes(block, begin, end))
        starts.append(begin + at)
        at += size
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), data
    return np.concatenate(codes), np.concatenate(starts), data


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A code for each run of ``size`` words; texts with fewer words have one
    shingle of them all, texts without words none."""
    size = min(size, len(words))
    if size == 0:
        return words
    runs = len(words) - size + 1
    codes = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        codes = codes * np.uint64(_BASE) + words[k : k + runs]
    return mix(codes)

"""Counts of characters, words and lines of one text, taken from its bytes.

Words are runs of characters other than ASCII white space. One histogram of
the UTF-8 bytes gives every character count at once.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

WHITE_SPACE = np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
PUNCTUATION = np.frombuffer(b".,;:!?", dtype=np.uint8)


def byte_counts(data: bytes) -> np.ndarray:
    """How often each byte value occurs in ``data``."""
    return np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)


def code_points(counts: np.ndarray) -> int:
    """Characters behind a histogram of UTF-8 bytes: every byte that doesn't
    continue a character begins one."""
    return int(counts.sum() - counts[0x80:0xC0].sum())


def repeated_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that the text holds twice or
    more; a word in several such windows counts once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    repeated = np.fromiter((count[window] > 1 for window in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())

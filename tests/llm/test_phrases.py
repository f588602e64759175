"""Collocations against a plain version that counts every phrase. Texts are
made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import rows
from tillroll.llm.phrases import Trie, collocations


def collocations_by_counting(docs, least, most):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for size in (1, 2, 3, 4):
                found.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in phrases.items():
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = any(
                100 * b >= 80 * a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))
                for p, b in phrases.items()
            )
            if not inside:
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("trie_size", [1_000_000, 40])
def test_collocations_equal_plain_counts(spark, trie_size):
    rng = random.Random(3)
    words = ["new", "York", "NEW", "york", "of", "the", "a", "é", "É", "x#", " ", "w" * 300_000]
    ends = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "\x0b", "?"]
    docs = [("en", "new york city hall. " * 9), ("fr", None), (None, ""), ("und", "new york"), (None, "new york"), ("xx", " . ")]
    for _ in range(120):
        weights = [9] * 11 + [0.05]
        text = "".join(w + rng.choice(ends) for w in rng.choices(words, weights, k=rng.randrange(60)))
        docs.append((rng.choice(["en", "fr", None]), text))
    table = spark.createDataFrame([(*doc, k) for k, doc in enumerate(docs)], "lang string, text string, n int")
    found = sorted(rows(collocations(table.repartition(4), least=5, most=60, trie_size=trie_size)))
    assert len(found) > 100
    assert found == collocations_by_counting(docs, 5, 60)


def test_trie_counts_overlapping_phrases():
    phrases = np.array([[7, 7, 0], [7, 7, 7], [7, 9, 0], [9, 7, 0], [9, 9, 7], [5, 9, 0]], dtype=np.uint64)
    trie = Trie(phrases)
    codes = np.array([7, 7, 7, 9, 9, 7, 3, 5, 9], dtype=np.uint64)
    total = trie.count(codes, np.array([0, 0, 0, 0, 0, 0, 0, 0, 1]))
    counted = {tuple(w for w in path.tolist() if w): int(n) for path, n in zip(trie.path, total, strict=True) if n}
    assert counted == {(7, 7): 2, (7, 7, 7): 1, (7, 9): 1, (9, 7): 1, (9, 9): 1, (9, 9, 7): 1}


def test_no_documents(spark):
    assert rows(collocations(spark.createDataFrame([], "lang string, text string"))) == []

"""Bottom-k fingerprints against exact shingle sets, and the edited texts
against a plain loop. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm.fingerprints import SHINGLE, Sketch, edited_fingerprints, merged_fingerprints


def text_of(numbers) -> str:
    return " ".join(f"w{k}" for k in numbers)


def shingles(numbers) -> set:
    return {tuple(numbers[k : k + SHINGLE]) for k in range(len(numbers) - SHINGLE + 1)}


@pytest.mark.parametrize("shared", [0, 500, 2500, 3000])
def test_estimates_are_near_the_exact_values(shared):
    a, b = list(range(3000)), list(range(3000 - shared, 6000 - shared))
    exact = shingles(a), shingles(b)
    first, second = Sketch.of_text(text_of(a), 1024), Sketch.of_text(text_of(b), 1024)
    assert abs(first.resemblance(second) - len(exact[0] & exact[1]) / len(exact[0] | exact[1])) < 0.06
    assert abs(first.containment(second) - len(exact[0] & exact[1]) / len(exact[0])) < 0.12
    assert abs(first.distinct() / len(exact[0]) - 1) < 0.12


def test_merging_parts_equals_the_whole():
    rng = random.Random(1)
    words = [rng.randrange(900) for _ in range(4000)]
    parts = [Sketch.of_text(text_of(words[k : k + 1000 + SHINGLE - 1])) for k in range(0, 4000, 1000)]
    merged = parts[0].merge(parts[1]).merge(parts[2].merge(parts[3]))
    whole = Sketch.of_text(text_of(words))
    assert np.array_equal(merged.hashes, whole.hashes)
    assert np.array_equal(Sketch.parse(str(whole)).hashes, whole.hashes)


def test_groups_are_merged(spark):
    docs = [("a", "one two three four five six"), ("a", "two three four five six seven"), ("b", None), (None, "x")]
    found = merged_fingerprints(spark.createDataFrame(docs, "source string, text string").repartition(4), "source")
    assert {row["source"]: row["distinct_shingles"] for row in found.collect()} == {"a": 3.0, "b": 0.0, None: 1.0}


@pytest.mark.parametrize("count", [0, 1, 2, 400])
def test_edited_texts_take_their_second_half_from_the_next_document(spark, count):
    rng = random.Random(count)
    ids = rng.sample(range(-(10**12), 10**12), count)
    texts = [rng.choice([None, "", "é😀 " * rng.randrange(9), text_of(range(rng.randrange(40)))]) for _ in ids]
    docs = spark.createDataFrame(list(zip(ids, texts, range(count))), "doc_id bigint, text string, place int")
    found = {row["doc_id"]: row for row in edited_fingerprints(docs.repartition(3)).collect()}
    ordered = sorted(zip(ids, texts), reverse=True)
    assert len(found) == count
    for k, (doc_id, text) in enumerate(ordered):
        text, after = text or "", ordered[(k + 1) % count][1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        sketches = [Sketch.of_text(t) for t in (text, edited, after)]
        assert (row["fingerprint"], row["edited_fingerprint"]) == (str(sketches[0]), str(sketches[1]))
        assert (row["near_edited"], row["near_next"]) == tuple(sketches[0].resemblance(s) for s in sketches[1:])


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = [(None, "a b"), (None, "c"), (1, "d"), (1, "d"), (2, "e f g h")]
    found = edited_fingerprints(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert sorted(found.toPandas()["n_chars"]) == [1, 1, 1, 3, 7]

"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes six words of a short window and ignores the others, so a match
survives substituted words at the ignored places. The four masks together hit
every overlap of 13 words with up to two substitutions, and every one of 16
words with up to three. Each hit is then checked: document and test item are
laid over one another at that place, and a window of 13 words counts as leaked
if at least four fifths of its words agree.

Test items are shorter than a window when they have fewer than 13 words; four
fifths of the whole item must agree then, and masks of their own hit every such
match, so those of one to four words must agree as a whole. Null and empty
items match nothing, and null and empty documents have no matches. Repeated rows
of documents or items are each reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.words import mix, word_codes

#: Word positions that each mask looks at.
MASKS = ((0, 1, 7, 8, 9, 10), (0, 1, 2, 4, 5, 9), (0, 1, 3, 6, 7, 8), (0, 3, 6, 8, 9, 10))
WINDOW = 13
AGREEMENT = 0.8
FILTER_BITS = 22


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for a whole item of ``size`` words, below a window. The words are
    dealt to a few parts, and each mask leaves out as many parts as words may
    differ, so one of them ignores all words that do."""
    changed = size - math.ceil(AGREEMENT * size)
    parts = np.array_split(np.arange(size), 2 * changed + 1)
    return [tuple(np.concatenate(kept).tolist()) for kept in combinations(parts, changed + 1)]


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the masked words at each place where the mask fits."""
    places = max(len(words) - mask[-1], 0)
    codes = np.full(places, hash(mask) & 0xFFFF, dtype=np.uint64)
    for at in mask:
        codes = mix(codes + words[at : at + places])
    return codes


class TestItems:
    """The seeds of a block of test items, sorted, behind a bit filter."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = [word_codes(text)[0] for text in texts]
        kept = [k for k, w in enumerate(words) if len(w)]
        self.ids, self.words = [ids[k] for k in kept], [words[k] for k in kept]
        short = {n: short_masks(n) for n in sorted({len(w) for w in self.words if len(w) < WINDOW})}
        self.masks = list(dict.fromkeys([*MASKS, *(mask for masks in short.values() for mask in masks)]))
        seeds, items, places = [], [], []
        for item, w in enumerate(self.words):
            for mask in short.get(len(w), MASKS):
                found = _seeds(w, mask)
                seeds.append(found)
                items.append(np.full(len(found), item))
                places.append(np.arange(len(found)))
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.concatenate([np.zeros(0, np.int64), *items])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[seeds >> np.uint64(64 - FILTER_BITS)] = True

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Leaked stretches of a document: item, first word, words and how
        many of them agree."""
        diagonals = set()
        for mask in self.masks:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.filter[seeds >> np.uint64(64 - FILTER_BITS)])
            left, right = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(self.seeds, seeds[at], "right")
            for place, first, last in zip(at[left < right], left[left < right], right[left < right]):
                diagonals.update(zip(self.item[first:last].tolist(), (place - self.place[first:last]).tolist()))
        found = []
        for item, shift in sorted(diagonals):
            test = self.words[item]
            start, end = max(shift, 0), min(shift + len(test), len(words))
            agree = test[start - shift : end - shift] == words[start:end]
            window = min(WINDOW, len(test))
            if len(agree) < window:
                continue
            total = np.concatenate((np.zeros(1, np.int64), np.cumsum(agree)))
            hits = np.flatnonzero(total[window:] - total[:-window] >= AGREEMENT * window)
            if len(hits):
                first, last = int(hits[0]), int(hits[-1]) + window
                found.append((item, start + first, last - first, int(total[last] - total[first])))
        return found


def item_blocks(benchmark: DataFrame, most_chars: int = 8_000_000) -> Iterator[TestItems]:
    """The benchmark in blocks of at most ``most_chars`` characters (or one
    item), so that a block's size in memory has a bound."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if ids and size + len(row["text"] or "") > most_chars:
            yield TestItems(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    yield TestItems(ids, texts)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per stretch of a document that repeats a test item:
    ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``n_agreeing``.

    Documents are read once per block of the benchmark and never shuffled.
    """
    rows, spark = docs.select("doc_id", "text"), docs.sparkSession
    doc_kind = rows.schema[0].dataType.simpleString()
    item_kind = benchmark.select("item_id").schema[0].dataType
    names = ["doc_id", "item_id", "first_word", "n_words", "n_agreeing"]
    found = None
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                hits = [(row, *hit) for row, text in enumerate(batch["text"]) for hit in items.overlaps(word_codes(text.as_py())[0])]
                columns = np.array(hits, dtype=np.int64).reshape(-1, 5).T
                item_ids = pa.array([items.ids[k] for k in columns[1]], item_type)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(columns[0])), item_ids, *map(pa.array, columns[2:])], names)

        item_type = pa.int64() if item_kind.simpleString() == "bigint" else None
        part = rows.mapInArrow(
            search, f"doc_id {doc_kind}, item_id {item_kind.simpleString()}, first_word bigint, n_words bigint, n_agreeing bigint"
        )
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    kept = docs
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not shared.value.overlaps(word_codes(text.as_py())[0]) for text in batch["text"]]
                yield batch.filter(pa.array(clean, pa.bool_()))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept

"""Quality rules: which documents are worth training on.

A document fails outright when it is very short or mostly repeats itself.
The rest is judged by gradient-boosted trees over document statistics, fitted
on labelled documents. More symbols, repeated words or repeated lines can only
lower a document's score, whatever the sample says.

Null and empty texts have no words and fail. Repeated rows are judged alike;
a table without labels keeps whatever the outright rules keep.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_statistics import (
    PUNCTUATION,
    SYMBOLS,
    WHITE_SPACE,
    byte_counts,
    code_points,
    repeated_lines,
    repeated_words,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words",
    "word_length",
    "symbol_rate",
    "repeated_line_rate",
    "repeated_word_rate",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "digit_rate",
    "distinct_word_rate",
)
#: Features that may only lower the score as they grow.
FALLING = {FEATURES.index(name): -1 for name in ("symbol_rate", "repeated_line_rate", "repeated_word_rate")}


def document_statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """``COUNTS`` and ``FEATURES`` of one text."""
    data = (text or "").encode()
    counts, words = byte_counts(data), data.split()
    n_words = len(words)
    word_chars = code_points(counts) - int(counts[WHITE_SPACE].sum())
    n_symbols, n_lines = int(counts[SYMBOLS].sum()), int(counts[10]) + 1
    n_dup_lines, n_repeat_words = repeated_lines(data), repeated_words(words)
    per_word, per_char = 1.0 / max(n_words, 1), 1.0 / max(word_chars, 1)
    features = (
        float(np.log1p(n_words)),
        word_chars * per_word,
        n_symbols * per_char,
        n_dup_lines / n_lines,
        n_repeat_words * per_word,
        counts[65:91].sum() * per_char,
        counts[PUNCTUATION].sum() * per_char,
        counts[33] * per_char,
        counts[48:58].sum() * per_char,
        len(set(words)) * per_word,
    )
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), features


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees on at most ``max_training_rows`` labelled documents
    (``labels``: ``doc_id``, ``quality``, 1 for good)."""

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [list(document_statistics(text.as_py())[1]) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch["label"]], ["features", "label"])

    sample = labelled_sample(docs, labels, "quality", max_training_rows)
    rows = sample.mapInArrow(features, "features array<double>, label int").toPandas()
    x = np.array(rows["features"].to_list(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_boosted_trees(x, rows["label"].to_numpy(), monotonic=FALLING)


def _judge(texts: pa.Array, model: BoostedTrees, least: float) -> tuple[np.ndarray, ...]:
    """The counts (one row each), ``base_failed``, ``quality`` and ``kept`` of a batch."""
    found = [document_statistics(text.as_py()) for text in texts]
    counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(COUNTS))
    quality = model.probability(np.array([f for _, f in found]).reshape(-1, len(FEATURES)))
    failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
    return counts, failed, quality, ~failed & (quality >= least)


def judge_quality(docs: DataFrame, model: BoostedTrees, least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed`` (fewer
    than 50 words, or over half of the words in repeated windows),
    ``quality`` (the trees' probability of a good document) and ``kept``
    (not failed, and a quality of ``least`` or more)."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *rest = _judge(batch["text"], model, least)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts.T), *map(pa.array, rest)],
                ["doc_id", *COUNTS, "base_failed", "quality", "kept"],
            )

    rows = docs.select("doc_id", "text")
    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    return rows.mapInArrow(
        judge, f"doc_id {rows.schema[0].dataType.simpleString()}, {columns}, base_failed boolean, quality double, kept boolean"
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    model = fit_quality_model(docs, labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch["text"], model, least)[-1]))

    return docs.mapInArrow(keep, docs.schema)

"""Toxicity scores from gradient-boosted trees over dense features.

The trees see how dense a text is in insults, how close these stand to a word
of the second person, and how much it shouts, punctuates and disguises words.
The insults are learnt from labelled documents as word beginnings, so every
inflected form counts. An isotonic curve, fitted on labelled rows that the
trees didn't see, turns their score into a probability.

Null and empty texts are scored like any other, from features that are all
zero. Repeated rows get equal scores. Without labelled rows every score is the
same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosted_trees import BoostedTrees, IsotonicCurve, fit_boosted_trees, fit_isotonic
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_statistics import PUNCTUATION, SYMBOLS, byte_counts, code_points

#: Words of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words.
LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi")
SHORTEST, LONGEST = 3, 10
INSULT, DISGUISED, ADDRESS = 1, 2, 4
NEAR = 5
N_FEATURES = 9


class WordKinds(dict):
    """Kinds of lower-case words (a sum of flags), worked out once per word."""

    def __init__(self, insults: frozenset[str], most: int = 200_000):
        super().__init__()
        self.insults, self.most = insults, most

    def _insult(self, word: str) -> bool:
        return any(word[:n] in self.insults for n in range(SHORTEST, min(len(word), LONGEST) + 1))

    def __missing__(self, raw: str) -> int:
        word = raw.strip(".,;:!?\"'()*#$%&|<>")
        plain = re.sub(r"[\W_]", "", word.translate(LOOK_ALIKES))
        kind = ADDRESS * (word in SECOND_PERSON)
        if self._insult(word):
            kind += INSULT
        elif plain != word and self._insult(plain):
            kind += INSULT + DISGUISED
        if len(self) < self.most:
            self[raw] = kind
        return kind


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """The dense features of one text."""
    text = text or ""
    counts = byte_counts(text.encode())
    flags = np.fromiter(map(kinds.__getitem__, text.lower().split()), dtype=np.int8)
    insults = np.flatnonzero(flags & INSULT)
    near = 0
    if len(insults):
        address = np.flatnonzero(flags & ADDRESS)
        around = np.searchsorted(address, insults + NEAR, "right") - np.searchsorted(address, insults - NEAR)
        near = int((around > 0).sum())
    per_word, per_char = 1.0 / max(len(flags), 1), 1.0 / max(code_points(counts), 1)
    return [
        len(insults) * per_word,
        float(len(insults)),
        near * per_word,
        near / max(len(insults), 1),
        float((flags & DISGUISED > 0).sum()) * per_word,
        counts[65:91].sum() * per_char,
        counts[33] * per_char,
        counts[PUNCTUATION].sum() * per_char,
        counts[SYMBOLS].sum() * per_char,
    ]


@dataclass(frozen=True)
class ToxicityModel:
    insults: frozenset[str]
    trees: BoostedTrees
    curve: IsotonicCurve


def learn_insults(sample: DataFrame, least_docs: int = 5, ratio: float = 20.0) -> frozenset[str]:
    """Word beginnings that mark toxic documents.

    ``sample`` has ``text`` and ``label``. A beginning counts if it occurs in
    at least ``least_docs`` toxic documents, and in them ``ratio`` times as
    often as in the others.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                words = set(re.findall(r"[^\W\d_]{3,}", (text.as_py() or "").lower()))
                found[label].update({word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)})
        stems = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"stem": stems, "clean": [found[0][s] for s in stems], "toxic": [found[1][s] for s in stems]})

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return frozenset()
    stems = sample.select("text", "label").mapInArrow(count, "stem string, clean bigint, toxic bigint")
    rates = stems.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = rates.where(
        (F.col("toxic") >= least_docs) & (F.col("toxic") / sizes[1] >= ratio * (F.col("clean") + 0.5) / sizes[0])
    )
    return frozenset(row["stem"] for row in telling.collect())


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, where=None, max_training_rows: int = 20_000) -> ToxicityModel:
    """Learn insults, trees and calibration from at most ``max_training_rows``
    labelled documents (``labels``: ``doc_id``, ``toxic``, 1 for toxic).

    Half of the sample teaches the insults, a quarter each fits the trees and
    the calibration, so that each step sees texts new to the one before.
    """
    sample = labelled_sample(docs, labels, "toxic", max_training_rows, where).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    )
    insults = learn_insults(sample.where("part < 2"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(insults)
        for batch in batches:
            values = [text_features(text.as_py(), kinds) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.list_(pa.float64())), batch["label"], batch["part"]], ["features", "label", "part"]
            )

    rest = sample.where("part >= 2").select("text", "label", "part")
    rows = rest.mapInArrow(features, "features array<double>, label int, part bigint").toPandas()
    x, y = np.array(rows["features"].to_list(), dtype=np.float64).reshape(-1, N_FEATURES), rows["label"].to_numpy()
    fit, calibrate = rows["part"].to_numpy() == 2, rows["part"].to_numpy() == 3
    trees = fit_boosted_trees(x[fit], y[fit], depth=3)
    return ToxicityModel(insults, trees, fit_isotonic(trees.margin(x[calibrate]), y[calibrate]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the probability of a toxic text) for
    every document."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(model.insults)
        for batch in batches:
            values = [text_features(text.as_py(), kinds) for text in batch["text"]]
            margin = model.trees.margin(np.array(values).reshape(-1, N_FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.curve(margin))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")

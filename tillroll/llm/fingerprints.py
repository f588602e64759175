"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint keeps the ``size`` smallest of the 48-bit hashes of a text's
distinct shingles of five words (a bottom-k sketch). Fingerprints of parts can
be merged to the fingerprint of the whole. Two of them tell how much two texts
resemble each other, how much of one the other contains, and one alone tells
how many distinct shingles its text has. Words are compared without case and
punctuation; a text of one to four words has one shingle of them all.

Null and empty texts, and those without words, have an empty fingerprint. Two
empty fingerprints are alike, and one is unlike any other.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import shingle_codes, word_codes

SHINGLE = 5
HASH_BITS = 48


@dataclass(frozen=True)
class Sketch:
    """Ascending distinct hashes; all of them if there are fewer than ``size``."""

    hashes: np.ndarray
    size: int = 128

    @classmethod
    def of_text(cls, text: str | None, size: int = 128) -> Sketch:
        codes = np.unique(shingle_codes(word_codes(text)[0], SHINGLE) >> np.uint64(64 - HASH_BITS))
        return cls(codes[:size], size)

    def merge(self, other: Sketch) -> Sketch:
        """The sketch of both texts' shingles together."""
        size = min(self.size, other.size)
        return Sketch(np.union1d(self.hashes, other.hashes)[:size], size)

    def distinct(self) -> float:
        """Estimated number of distinct shingles; exact below ``size``."""
        if len(self.hashes) < self.size:
            return float(len(self.hashes))
        return (self.size - 1) * 2.0**HASH_BITS / (float(self.hashes[-1]) + 1)

    def resemblance(self, other: Sketch) -> float:
        """Estimated share of all shingles of two texts that they have in
        common: among the smallest hashes of both together, which are a fair
        sample, the share that both sketches hold."""
        both = self.merge(other).hashes
        if not len(both):
            return 1.0
        shared = np.isin(both, self.hashes, assume_unique=True) & np.isin(both, other.hashes, assume_unique=True)
        return float(shared.mean())

    def containment(self, other: Sketch) -> float:
        """Estimated share of this text's shingles that ``other`` has too."""
        if not len(self.hashes):
            return 1.0
        shared = self.resemblance(other) * self.merge(other).distinct()
        return min(shared / self.distinct(), 1.0)

    def __str__(self) -> str:
        """Six bytes per hash, in base64."""
        return base64.b64encode(self.hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()

    @classmethod
    def parse(cls, text: str, size: int = 128) -> Sketch:
        parts = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BITS // 8)
        return cls(np.pad(parts, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64), size)


def merged_fingerprints(docs: DataFrame, key: str, size: int = 128) -> DataFrame:
    """``key``, ``fingerprint`` and ``distinct_shingles`` of all texts of a
    group together, such as a source. Each task merges its own documents
    first, so a group of any size sends one fingerprint per task."""
    kind = docs.schema[key].dataType.simpleString()

    def merge_rows(batches: Iterable[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            for group, value in zip(batch[key].to_pylist(), batch[1]):
                sketch = read(value.as_py())
                merged[group] = merged[group].merge(sketch) if group in merged else sketch
        columns = [list(merged), [str(s) for s in merged.values()], [s.distinct() for s in merged.values()]]
        types = [docs_type, pa.string(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [key, "fingerprint", "distinct_shingles"])

    docs_type = docs.select(key).limit(0).toArrow().schema[0].type
    schema = f"`{key}` {kind}, fingerprint string, distinct_shingles double"
    parts = docs.select(key, "text").mapInArrow(lambda batches: merge_rows(batches, lambda text: Sketch.of_text(text, size)), schema)
    dealt = parts.select(key, "fingerprint").repartition(key)
    return dealt.mapInArrow(lambda batches: merge_rows(batches, lambda text: Sketch.parse(text, size)), schema)


def with_next_text(docs: DataFrame, stretches: int) -> DataFrame:
    """``doc_id``, ``text``, ``stretch``, ``place`` and ``asked`` of all
    documents, so that within a stretch, in the order of ``place``, each row
    with ``asked`` is followed by the next document in descending order of ids;
    after the smallest id comes the greatest.

    The ids are cut into stretches of about equal size, and the first document
    of a stretch is also put at the end of the one before it, without
    ``asked``. Equal ids are in no given order; rows without an id come last.
    """
    # Of a bitwise complement, the order is reversed and nothing overflows.
    place = F.coalesce(F.bitwise_not("doc_id"), F.lit((1 << 63) - 1))
    rows = docs.select("doc_id", "text", place.alias("place"))
    cuts = sorted(set(rows.approxQuantile("place", [k / stretches for k in range(1, stretches)], 0.1 / stretches)))
    stretch = F.lit(0)
    if cuts:
        above = F.array(*(F.lit(min(int(cut), (1 << 63) - 1)) for cut in cuts))
        stretch = F.aggregate(above, F.lit(0), lambda n, cut: n + (F.col("place") > cut).cast("int"))
    rows = rows.withColumn("stretch", stretch)
    # One number per stretch.
    firsts = sorted(rows.groupBy("stretch").agg(F.min("place").alias("place")).collect())
    asked = rows.withColumn("asked", F.lit(True))
    if not firsts:
        return asked
    before = {first["place"]: firsts[k - 1]["stretch"] for k, first in enumerate(firsts)}
    copies = rows.where(F.col("place").isin(list(before)))
    copies = copies.withColumn("n", F.row_number().over(Window.partitionBy("place").orderBy("text"))).where("n = 1")
    target = F.create_map(*(F.lit(value) for pair in before.items() for value in pair))[F.col("place")]
    ends = copies.select("doc_id", "text", F.lit(None).cast("bigint").alias("place"), target.alias("stretch"), F.lit(False).alias("asked"))
    return asked.unionByName(ends)


def edited_fingerprints(docs: DataFrame, size: int = 128) -> DataFrame:
    """The fingerprint of every document and of an edited text of it, whose
    second half is replaced by the beginning of the next document in
    descending order of ids: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the resemblance of the
    fingerprint to that of the edited text (``near_edited``) and to that of the
    next document (``near_next``). Whole texts are exchanged once."""
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["stretch", F.col("place").asc_nulls_last()]
    ordered = with_next_text(docs, stretches).repartition("stretch").sortWithinPartitions(*order)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for doc_id, text, asked in zip(batch["doc_id"].to_pylist(), batch["text"], batch["asked"].to_pylist()):
                text = text.as_py() or ""
                own = Sketch.of_text(text, size)
                if waiting:
                    out.append(_compared(*waiting, text, own, size))
                waiting = (doc_id, text, own) if asked else None
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()])))
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("doc_id", "text", "asked").mapInArrow(compare, schema)


def _compared(doc_id: int | None, text: str, own: Sketch, next_text: str, next_sketch: Sketch, size: int) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + next_text[:half]
    sketch = Sketch.of_text(edited, size)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, str(own), str(sketch), own.resemblance(sketch), own.resemblance(next_sketch)

"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of shingles of five words: how often each occurs
in it, times how rare its words are in the corpus. Rarity comes from words
because a shingle's own frequency mostly tells how often its text was copied,
and would hide large families of copies. Weighted samples of the set are
grouped into bands, and documents that agree in a band are compared by exact
weighted Jaccard similarity.

A bucket of one band may hold a third of the corpus, so its members are not
all compared with one another but with the bucket's hub, the member whose
bands are shared most widely (in a family of edited copies that is the text
they were made from). Most buckets then lie within one class. In each other
bucket, the members outside its largest class are compared with all members,
in blocks: of every two documents that share a bucket, either both are in one
class already or they are compared.

Texts with the same words, null and empty ones included, form one class from
the start, whatever their case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.words import shingle_codes, word_codes

SHINGLE = 5
#: Buckets of the hashed document frequencies; their number is fixed, so the
#: table is a few MB whatever the corpus.
FREQUENCY_BITS = 18
BANDS, ROWS = 12, 4
_TABLE_BITS = 12
#: Documents compared at once with a stream of up to ``STREAM`` others.
BLOCK, STREAM = 128, 4096
_SKETCH_BITS = 10


class WeightedSampler:
    """Draws ``BANDS * ROWS`` consistent samples from weighted shingle sets.

    The gamma and uniform variables of each pair of shingle and sample come
    from fixed tables, addressed by the shingle's code.
    """

    def __init__(self) -> None:
        rng = np.random.default_rng(20)
        size = 1 << _TABLE_BITS
        self.r = rng.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_c = np.log(rng.gamma(2.0, 1.0, size)).astype(np.float32)
        self.beta = rng.random(size, dtype=np.float32)
        self.turn = rng.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for a set of (sorted, distinct) codes."""
        samples = len(self.turn)
        best, key = np.full(samples, np.inf, dtype=np.float32), np.zeros(samples, dtype=np.uint64)
        column = np.arange(samples)
        for at in range(0, len(codes), 1024):
            part, log_weight = codes[at : at + 1024], np.log(weights[at : at + 1024])[:, None]
            drawn = part[:, None] * self.turn
            slot = (drawn >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
            r, beta = self.r.take(slot), self.beta.take(slot)
            step = np.floor(log_weight / r + beta)
            slot = (drawn >> np.uint64(64 - 2 * _TABLE_BITS) & np.uint64((1 << _TABLE_BITS) - 1)).view(np.int64)
            log_a = self.log_c.take(slot) - r * (step - beta + 1)
            first = log_a.argmin(axis=0)
            value = log_a[first, column]
            better = value < best
            drawn = part[first] + step[first, column].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            best, key = np.where(better, value, best), np.where(better, drawn, key)
        turned = (key * self.turn).reshape(BANDS, ROWS)
        return (turned ^ (turned >> np.uint64(31))).sum(axis=1, dtype=np.uint64)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hash bucket of words, over all
    documents: from 1 (in every document) to 2 (in one)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << FREQUENCY_BITS) + 1, dtype=np.int32)
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(_bucket(word_codes(text.as_py())[0]))] += 1
            total[-1] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "docs"])

    counts = docs.select("text").mapInArrow(count, "bucket int, docs int").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros((1 << FREQUENCY_BITS) + 1)
    frequency[counts["bucket"]] = counts["docs"]
    most = max(frequency[-1], 2.0)
    return (1.0 + np.log(most / np.clip(frequency[:-1], 1, most)) / np.log(most)).astype(np.float32)


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def weighted_set(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's word codes, sorted, and their weights:
    occurrences times the mean rarity of the words."""
    codes, first, times = np.unique(shingle_codes(words, SHINGLE), return_index=True, return_counts=True)
    size = min(SHINGLE, len(words))
    total = np.concatenate((np.zeros(1), np.cumsum(rarity[_bucket(words)], dtype=np.float64)))
    return codes, (times * (total[first + size] - total[first]) / max(size, 1)).astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over sum of the larger ones; 0 if either
    set is empty."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return shared / (float(a[1].sum()) + float(b[1].sum()) - shared) if shared else 0.0


def _signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, ``words`` (a 128-bit code of the word sequence) and
    ``bands`` of every document; texts without words have no bands."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            words, bands = [], []
            for text in batch["text"]:
                codes = word_codes(text.as_py())[0]
                place = np.arange(1, 2 * len(codes) + 1, 2, dtype=np.uint64)
                words.append((codes * place).sum(dtype=np.uint64).tobytes() + ((codes ^ place) * codes * place).sum(dtype=np.uint64).tobytes())
                found = sampler.bands(*weighted_set(codes, rarity)) if len(codes) else np.zeros(0, np.uint64)
                bands.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "words", "bands"]
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, words binary, bands array<bigint>")


def _similar(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """``member``, ``hub`` and ``similar`` for each pair, from their texts."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hub_set = None, None
        for batch in batches:
            similar = []
            for hub, hub_text, text in zip(batch["hub"].to_pylist(), batch["hub_text"], batch["text"]):
                if hub != known:
                    known, hub_set = hub, weighted_set(word_codes(hub_text.as_py())[0], rarity)
                similar.append(weighted_jaccard(hub_set, weighted_set(word_codes(text.as_py())[0], rarity)) >= least)
            yield pa.RecordBatch.from_arrays([batch["member"], batch["hub"], pa.array(similar)], ["member", "hub", "similar"])

    members = pairs.join(texts.withColumnRenamed("doc_id", "member"), "member")
    hubs = texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    return members.join(hubs, "hub").mapInArrow(compare, "member bigint, hub bigint, similar boolean")


def _links_between_classes(rows: DataFrame, roots: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """Links (``a``, ``b``) between members of one bucket that ``roots`` puts
    in different classes; one for each two classes of a block is enough."""
    placed = rows.select("bucket", "member").join(roots.withColumnRenamed("node", "member"), "member", "left")
    placed = placed.select("bucket", "member", F.coalesce("root", "member").alias("class"))
    count = placed.groupBy("bucket", "class").count()
    mixed = count.groupBy("bucket").agg(
        F.max_by("class", F.struct("count", "class")).alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("blocks"),
        F.ceil(F.sum("count") / STREAM).alias("streams"),
        F.sum("count").alias("members"),
    )
    # Of two members, one is the hub, so they have been compared.
    placed = placed.join(mixed.where("blocks > 0 and members > 2"), "bucket")
    block, stream = F.pmod(F.xxhash64("member"), "blocks"), F.pmod(F.xxhash64("member", F.lit(1)), "streams")
    asked = placed.where("class <> main").select(
        "bucket", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("streams") - 1)).alias("stream"), F.lit(0).alias("turn"), "member", "class"
    )
    others = placed.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), stream.alias("stream"), F.lit(1).alias("turn"), "member", "class"
    )
    group = ["bucket", "block", "stream"]
    dealt = asked.union(others).join(texts.withColumnRenamed("doc_id", "member"), "member")
    dealt = dealt.repartition(*group).sortWithinPartitions(*group, "turn")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = None, None
        for batch in batches:
            found = []
            keys = zip(*(batch[name].to_pylist() for name in (*group, "turn", "member", "class")))
            for (*key, turn, member, root), text in zip(keys, batch["text"]):
                if key != known:
                    known, block = key, _Block(least)
                shingles = weighted_set(word_codes(text.as_py())[0], rarity)
                if turn == 0:
                    block.add(member, root, shingles)
                else:
                    found += [(member, other) for other in block.links(root, shingles)]
            ends = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


class _Block:
    """Documents to compare with a stream of others.

    Each is also kept as a sketch, its weights summed per hash of the shingle.
    The smaller sums of two sketches add up to no less than what their texts
    share, so a pair whose sketches are unlike needs no closer look.
    """

    def __init__(self, least: float) -> None:
        self.least = least
        self.members: list[tuple[int, int, tuple[np.ndarray, np.ndarray]]] = []
        self.sketches = np.zeros((BLOCK, 1 << _SKETCH_BITS), dtype=np.float32)
        self.linked: set[tuple[int, int]] = set()

    def _sketch(self, shingles: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        place = (shingles[0] >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
        return np.bincount(place, shingles[1], 1 << _SKETCH_BITS).astype(np.float32)

    def add(self, member: int, root: int, shingles: tuple[np.ndarray, np.ndarray]) -> None:
        if len(self.members) == len(self.sketches):
            self.sketches = np.concatenate((self.sketches, np.zeros_like(self.sketches)))
        self.sketches[len(self.members)] = self._sketch(shingles)
        self.members.append((member, root, shingles))

    def links(self, root: int, shingles: tuple[np.ndarray, np.ndarray]) -> Iterator[int]:
        """Members of other classes similar to a document of class ``root``."""
        sketch, sketches = self._sketch(shingles), self.sketches[: len(self.members)]
        shared = np.minimum(sketches, sketch).sum(axis=1)
        either = sketches.sum(axis=1) + sketch.sum() - shared
        # The margin covers rounding.
        for place in np.flatnonzero(shared >= (self.least - 0.001) * either):
            member, other, others = self.members[place]
            if other != root and (root, other) not in self.linked and weighted_jaccard(shingles, others) >= self.least:
                self.linked.add((root, other))
                yield member


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document (integer ids): the
    smallest id among the documents connected by links of a weighted Jaccard
    similarity of ``least`` or more."""
    rarity = word_rarity(docs)
    signed = _signatures(docs, rarity).checkpoint()
    same = signed.groupBy("words").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = same.select("first", F.posexplode("bands").alias("band", "key")).select(
        F.col("first").alias("member"), F.xxhash64("band", "key").alias("bucket")
    )
    sizes = buckets.groupBy("bucket").count().where("count > 1")
    shared = buckets.join(sizes, "bucket")
    weight = shared.groupBy("member").agg(F.sum(F.log("count")).alias("weight"))
    rows = shared.join(weight, "member").checkpoint()
    texts = docs.select("doc_id", "text").join(weight.select(F.col("member").alias("doc_id")), "doc_id", "left_semi").checkpoint()

    top = F.max(F.struct("weight", (-F.col("member")).alias("id")))
    hubs = rows.groupBy("bucket").agg(top.alias("top")).select("bucket", (-F.col("top.id")).alias("hub"))
    pairs = rows.select("bucket", "member").join(hubs, "bucket").where("member <> hub").select("member", "hub").distinct()
    links = _similar(pairs, texts, rarity, least).where("similar").select(F.col("member").alias("a"), F.col("hub").alias("b"))
    roots = connected_components(links)
    more = _links_between_classes(rows, roots, texts, rarity, least)
    roots = connected_components(roots.toDF("a", "b").union(more))
    classes = same.select("words", "first").join(roots, F.col("first") == F.col("node"), "left")
    return signed.select("doc_id", "words").join(
        classes.select("words", F.coalesce("root", "first").alias("class_id")), "words"
    ).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without the near copies of a document with a smaller
    id, with all their columns. Documents without an id all stay."""
    first = near_duplicate_classes(docs, least).where("doc_id = class_id").select("doc_id")
    known = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    return known.union(docs.where("doc_id IS NULL"))

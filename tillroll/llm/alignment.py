"""How the tokens of two tokenizers line up in the same text.

Both tokenizers cut the same bytes, a byte-level one (A) and one of pieces (B).
Tokens of A and B are linked where their bytes overlap, and places where both
end a token cut them into groups. Counting in how many documents each pair of
ids is linked shows which token of one vocabulary stands for which of the
other.

The ends of tokens come from what the tokenizers report: A's character offsets
and B's byte spans. A token that ends inside a character, or that stands for a
single byte of one, is placed by the bytes it decodes to. Neither tokenizer
has a token that goes on after a word into the next blank, so equal words are
aligned once per task, and a text is put together from its words.

A text takes part if the tokens of A and those of B both decode to a blank and
the text; null and empty texts never do, nor do those with the character
U+2581, which B reads as a blank. All other documents have zeros and no groups.
Repeated rows are documents of their own; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.sources.storage import new_output_path

#: Where a word ends and blanks before the next one begin.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= +[^ ])")
BLANK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Words given to the tokenizers at once, and characters of text whose words are
#: looked up before the new ones are aligned.
WORDS_AT_ONCE, CHARS_AT_ONCE = 2_000, 8_000_000
#: Words remembered by a task at most.
WORDS_KEPT = 1_000_000


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class TokenPair:
    """Two tokenizers, and the alignment of every word met so far."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a = tokenizers.Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        # Offsets then cover the blanks of a token as well.
        self.a.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes, self.b_bytes = self._decoded_a(), self._decoded_b()
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError(f"{piece_path} has pieces that go on after a blank")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # Each id as it is written in a group: followed by another of its
        # side, or as the last of its side.
        ids_a, ids_b = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.written = [f"{k}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for k in ids]
        self.written_sizes = np.array([len(text) for text in self.written])
        self.forget()

    def _decoded_a(self) -> list[bytes]:
        """The bytes of each id of A. Its vocabulary writes printable bytes as
        they are and the others, in order, as the characters from U+0100."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
        return [bytes(byte_of[c] for c in self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]

    def _decoded_b(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(BLANK, " ").encode() for k, p in enumerate(pieces)]

    def forget(self) -> None:
        """Drop all words, to bound the memory of a task."""
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        # Per word: tokens of A, of B, groups, links and whether it is sound.
        self.sizes = np.zeros((0, 5), dtype=np.int64)
        self.first_link = np.zeros(0, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def words(self, text: str) -> np.ndarray:
        """Numbers of a text's words; new words are numbered on."""
        found = BETWEEN_WORDS.split(" " + text)
        return np.fromiter(map(self.index.__getitem__, found), np.int64, len(found))

    def learn(self) -> None:
        """Align the words numbered since the last call."""
        new = list(self.index)[len(self.groups) :]
        if not new:
            return
        # Blanks at the end of a text would run into those of a next word.
        alone = [[k] for k, word in enumerate(new) if word[-1].isspace()]
        together = [k for k, word in enumerate(new) if not word[-1].isspace()]
        chunks = alone + [together[at : at + WORDS_AT_ONCE] for at in range(0, len(together), WORDS_AT_ONCE)]
        texts, sizes, links = zip(*(self._align([new[k] for k in chunk]) for chunk in chunks))
        # Where each new word stands in what was aligned.
        place = np.argsort(np.concatenate(chunks))
        texts, sizes = list(chain.from_iterable(texts)), np.concatenate(sizes)
        first = len(self.links) + np.cumsum(sizes[:, 3]) - sizes[:, 3]
        self.links = np.concatenate([self.links, *links])
        self.groups += [texts[k] for k in place.tolist()]
        self.sizes = np.concatenate([self.sizes, sizes[place]])
        self.first_link = np.concatenate([self.first_link, first[place]])

    def _ends_a(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = self.a.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.int64)
        offsets = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        ends = offsets[:, 1]
        if len(data) > len(text):
            first_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            ends = np.append(first_bytes, len(data))[ends]
            # A token that the next one shares a character with ends inside it.
            inside = np.append(offsets[1:, 0] < offsets[:-1, 1], False)
            ends = np.where(inside, np.cumsum(self.a_sizes[ids]), ends)
        return ids, ends

    def _ends_b(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        ids = np.array([piece.id for piece in pieces], dtype=np.int64)
        # B puts the blank in front of the text itself.
        ends = np.array([piece.end for piece in pieces], dtype=np.int64) + 1
        sizes = self.b_sizes[ids]
        # The bytes of one character share its span.
        unclear = np.diff(ends, prepend=0) != sizes
        return ids, np.where(unclear, np.cumsum(sizes), ends)

    def _align(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For words that stand one after another: the groups of each as text,
        its sizes, and its links as ``a * number of B's ids + b``."""
        text = "".join(words)
        data = text.encode()
        (a, a_ends), (b, b_ends) = self._ends_a(text, data), self._ends_b(text)
        if any(b"".join(map(table.__getitem__, ids.tolist())) != data for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) == 1:
                return [""], np.zeros((1, 5), dtype=np.int64), np.zeros(0, dtype=np.int64)
            parts = [self._align([word]) for word in words]
            return [part[0][0] for part in parts], *(np.concatenate([part[k] for part in parts]) for k in (1, 2))
        # Between two neighbouring ends lies one token of each side, and two
        # tokens that overlap have exactly one such stretch in common.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)]
        cuts = np.intersect1d(a_ends, b_ends)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        group_a, group_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        last_a, last_b = (np.append(np.diff(group) > 0, True) for group in (group_a, group_b))
        codes = np.concatenate((a + last_a * len(self.a_bytes), 2 * len(self.a_bytes) + b + last_b * len(self.b_bytes)))
        codes = codes[np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")]
        written = "".join(map(self.written.__getitem__, codes.tolist()))
        upto = [np.searchsorted(e, word_ends, "right") for e in (a_ends, b_ends, cuts, ends)]
        sizes = np.column_stack([*(np.diff(u, prepend=0) for u in upto), np.ones(len(words), dtype=np.int64)])
        places = np.append(0, np.cumsum(self.written_sizes[codes])[upto[0] + upto[1] - 1]).tolist()
        return [written[i:j] for i, j in zip(places, places[1:])], sizes, links

    def digest(self, words: np.ndarray) -> str:
        """SHA-256 of a text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        digest, last = hashlib.sha256(), len(words) - 1
        for at in range(0, len(words), 1 << 16):
            part = "".join(map(self.groups.__getitem__, words[at : at + (1 << 16)].tolist()))
            digest.update((part[:-1] if at + (1 << 16) > last else part).encode())
        return digest.hexdigest()

    def pairs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of a text, and how often each occurs."""
        return np.unique(self.links[_runs(self.first_link[words], self.sizes[words, 3])], return_counts=True)


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, and ``pairs`` with ``times``: the distinct links of each
    document and how often it has them."""
    rows = docs.select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def describe(pair: TokenPair, ids: pa.Array, texts: list[np.ndarray | None]) -> pa.RecordBatch:
        pair.learn()
        sizes, digests, pairs, times = [], [], [], []
        for words in texts:
            sound = words is not None and bool(pair.sizes[words, 4].all())
            sizes.append(pair.sizes[words, :4].sum(axis=0) if sound else np.zeros(4, dtype=np.int64))
            digests.append(pair.digest(words) if sound else "")
            found = pair.pairs(words) if sound else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            pairs.append(found[0])
            times.append(found[1])
        ends = np.cumsum([0, *map(len, pairs)])
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(flat))) for flat in (pairs, times)]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, np.array(sizes).T), pa.array(digests), *lists], names)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(byte_level_path, piece_path)
        for batch in batches:
            first, size, texts = 0, 0, []
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                texts.append(pair.words(text) if text else None)
                size += len(text or "")
                if size >= CHARS_AT_ONCE or row == batch.num_rows - 1:
                    yield describe(pair, batch["doc_id"].slice(first, len(texts)), texts)
                    first, size, texts = row + 1, 0, []
                    if len(pair.groups) > WORDS_KEPT:
                        pair.forget()

    numbers = ", ".join(f"{name} bigint" for name in names[1:5])
    return rows.mapInArrow(align, f"doc_id {kind}, {numbers}, groups_sha256 string, pairs array<bigint>, times array<bigint>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``docs``, the number of documents that have it linked."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    return aligned.select("pairs").mapInArrow(tally, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))


def vocabulary_alignment(docs: DataFrame, byte_level_path: str, piece_path: str, block: int = 4_000_000) -> DataFrame:
    """How well each document's links agree with the corpus: ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the commonest of its id of A), ``count_sum`` (over all links, the documents
    that have the pair) and ``groups_sha256``.

    Documents are tokenized once and their distinct links stored. The counts
    go back to them as sorted arrays of up to ``block`` pairs (64 MB), each with
    a pass over the stored links. Pairs of a single document needn't be sent,
    and there are never more than the two vocabularies have pairs.
    """
    spark = docs.sparkSession
    stored, counted = new_output_path(spark, "aligned-documents"), new_output_path(spark, "linked-tokens")
    aligned = align_documents(docs, byte_level_path, piece_path).withColumn("row", F.monotonically_increasing_id())
    aligned.write.parquet(stored)
    aligned = spark.read.parquet(stored)
    width = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    count_pairs(aligned).withColumn("a", F.floor(F.col("pair") / width)).write.parquet(counted)
    counts = spark.read.parquet(counted)
    # One number per id of A.
    highest = dict(counts.groupBy("a").agg(F.max("docs")).collect())
    most = np.zeros(max(highest, default=0) + 1, dtype=np.int64)
    most[list(highest)] = list(highest.values())
    common = counts.where("docs > 1")
    blocks = -(-common.count() // block)
    schema = StructType([field for field in aligned.schema if field.name not in ("pairs", "times")])
    kept = list(schema.names)
    schema.add("n_best", LongType()).add("count_sum", LongType())
    scored = None
    for number in range(max(blocks, 1)):
        part = common.where(F.pmod(F.xxhash64("pair"), F.lit(max(blocks, 1))) == number).select("pair", "docs").toArrow()
        order = np.argsort(part["pair"].to_numpy())
        shared = spark.sparkContext.broadcast((part["pair"].to_numpy()[order], part["docs"].to_numpy()[order], most))

        def add(batches: Iterable[pa.RecordBatch], shared=shared, first=number == 0) -> Iterator[pa.RecordBatch]:
            pairs, docs, most = shared.value
            for batch in batches:
                links, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
                place = np.searchsorted(pairs, links)
                found = np.append(pairs, -1)[place] == links
                known = np.where(found, np.append(docs, 1)[place], 1)
                highest = most[links // width]
                # A pair in no block has one document. The first block counts
                # every pair so, and the block that holds a pair adds the rest.
                best, total = times * (found & (known == highest)), times * (known - 1)
                if first:
                    best, total = best + times * (highest == 1), total + times
                ends = np.cumsum(np.append(0, batch["pairs"].value_lengths().to_numpy()))
                sums = [np.diff(np.append(0, np.cumsum(values))[ends]) for values in (best, total)]
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, sums)], schema.names)

        part = aligned.mapInArrow(add, schema)
        scored = part if scored is None else scored.union(part)
    if blocks > 1:
        scored = scored.groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

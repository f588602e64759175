"""Packing tokenized documents into training sequences.

Every document is cut into pieces of one full sequence and a remainder.
Pieces are dealt at random to groups, and each group packs its own by
first-fit decreasing. A tournament tree over the bins' free space finds the
first bin that fits in logarithmic time. With thousands of pieces in a group
hardly any room is left over, and no task needs to see another's bins.

Every piece carries its token ids, so the pieces of a sequence, joined in the
order of their offsets, are the sequence itself.

Null and empty texts are documents of the end token alone. Repeated rows are
packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_DOCUMENT = 0
#: Has an id of its own, the one after the vocabulary's, also within a text.
SPECIAL = "<|endoftext|>"
#: Blanks before a word, more than the pattern above can take in one step. The
#: last one belongs to the word, the others are split from the text anyway.
LONG_BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{10000,}}(?!{re.escape(SPECIAL)})(?=[\S\x1c-\x1f])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary and their ids, from a rank file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_level_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of a byte-level vocabulary."""
    special = {SPECIAL: max(ranks.values()) + 1}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text, whose end-of-text marks have an id of their own."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text) if len(text) > 10_000 else ():
        for part in (text[at : run.start()], text[run.start() : run.end() - 1]):
            ids += encoding.encode(part, allowed_special={SPECIAL})
        at = run.end() - 1
    return ids + encoding.encode(text[at:], allowed_special={SPECIAL})


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``start`` (ids before the
    piece), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens`` (the document's ids with the end token) and
    ``ids`` (the piece's own)."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(ranks)
        # A few documents at a time, since their ids take as much room as their texts.
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            rows, pieces, tokens = [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), END_OF_DOCUMENT], dtype="<i4")
                tokens.append(ids)
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append(row)
                    pieces.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = np.array(pieces, dtype=np.int64).T
            ends = np.cumsum([0, *columns[1]], dtype=np.int32)
            ids_of_pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns), ids_of_pieces], names)

    rows = docs.select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: largest first, each into the first bin
    with room for it. Sizes are at most ``capacity``."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    # free[1] is the root; the bins are the leaves, and each inner node holds
    # the most free space below it.
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, group_size: int = 16_384) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    One row per piece: the columns of ``token_pieces``, ``sequence_id`` and
    ``offset`` (the piece's place there; pieces follow one another without
    gaps), with the ``ids`` last. At most ``group_size`` pieces are packed
    together on average. ``docs`` is read twice, first for its size.
    """
    # A text has at most as many tokens as bytes.
    n_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    most_pieces = docs.agg(F.count(F.lit(1)) + n_bytes / length).first()[0]
    groups = max(math.ceil(most_pieces / group_size), 1)

    def pack_group(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        sequence = (table["grp"].to_numpy() << 32) + bins
        placed = table.drop_columns(["grp", "ids"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))
        return placed.append_column("ids", table["ids"])

    pieces = token_pieces(docs, ranks, length)
    kind = pieces.schema["doc_id"].dataType.simpleString()
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups).cast("bigint")))
    return dealt.groupBy("grp").applyInArrow(
        pack_group,
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids array<int>",
    )

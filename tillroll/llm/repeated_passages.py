"""Passages that repeat an earlier document, by a distributed suffix sort.

A byte is repeated if a string of ``LENGTH`` bytes covers it that also starts
in a document with a smaller id. To find such strings without sorting every
suffix, each string picks an anchor: the place inside it whose next ``LEAD``
bytes have the smallest hash. Equal strings pick equal anchors, so comparing
the suffixes at anchors, about one in eighteen, is enough.

A first exchange of hashes finds the leads that several documents hold; only
suffixes with such a lead can matter and are exchanged as text.

Each task sorts the suffixes of a few MB of text into a run. A run keeps only
the smallest document for equal suffixes, so even a passage of the whole
corpus is one entry per run. Runs are front-coded (each entry stores what
differs from the one before) and dealt out by the hash of their lead. There a
loser tree merges them: its nodes compare offset-value codes, which hold the
length of the known common prefix and the first byte after it, so bytes known
to be equal are never looked at again. Entries next to each other with the
same lead are then compared string by string, which makes the result exact.

Null and empty texts have no bytes. Texts shorter than ``LENGTH`` repeat
nothing. Of equal documents all but the one with the smallest id are removed
as a whole. Rows without an id are left as they are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
LEAD = 16  # a power of two
#: Places within a string at which its anchor may lie.
CHOICES = LENGTH - LEAD + 1
#: Text sorted at once; small enough for a few hundred MB of working memory.
RUN_BYTES = 1 << 22
#: A suffix entry: the text from the anchor on, the text before the anchor,
#: the length of the latter plus 1, and how many strings share the anchor.
BEFORE = CHOICES - 1
WIDTH = LENGTH + BEFORE + 2
END = (WIDTH + 1) << 8


def _anchors(text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of its lead, first and last start of each group of
    neighbouring strings that share an anchor. ``valid`` marks the places
    where strings start."""
    codes, size, factor = text + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < LEAD:
        # From hashes of ``size`` bytes to those of twice as many.
        longer = codes[:-size] * np.uint64(factor)
        longer += codes[size:]
        codes, size, factor = longer, 2 * size, factor * factor % (1 << 64)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    # The place stands in the low bits: the first of equal leads wins.
    best = (codes & ~np.uint64((1 << 24) - 1)) | np.arange(len(codes), dtype=np.uint64)
    reach = 1
    while reach < CHOICES:
        step = min(reach, CHOICES - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    starts = np.flatnonzero(valid[: len(best)])
    anchor = (best[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(starts) != 1))))
    return anchor[new], codes[anchor[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _entries(text: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One row of ``WIDTH`` bytes per anchor; unused bytes are zero."""
    padded = np.concatenate((np.zeros(BEFORE, np.uint8), text, np.zeros(LENGTH, np.uint8)))
    around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + LENGTH)[anchor]
    place = np.arange(-BEFORE, LENGTH)
    around *= (place >= (first - anchor)[:, None]) & (place < (last + LENGTH - anchor)[:, None])
    sizes = np.stack((anchor - first + 1, last - first + 1), axis=1).astype(np.uint8)
    return np.concatenate((around[:, BEFORE:], around[:, :BEFORE], sizes), axis=1)


def _front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes each sorted row shares with the row before, and all others."""
    differs = np.ones((len(rows), WIDTH + 1), dtype=bool)
    differs[1:, :WIDTH] = rows[1:] != rows[:-1]
    shared = differs.argmax(axis=1).astype(np.uint8)
    shared[:1] = 0
    return shared, rows[np.arange(WIDTH) >= shared[:, None]]


def _decode(shared: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Undo ``_front_code``."""
    rows = np.zeros((len(shared), WIDTH), dtype=np.uint8)
    stored = np.arange(WIDTH) >= shared[:, None]
    rows[stored] = rest
    place = np.arange(len(shared))
    for column in range(int(shared.max(initial=0))):
        rows[:, column] = rows[np.maximum.accumulate(np.where(stored[:, column], place, 0)), column]
    return rows


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Equal-valued bytes of 64-bit numbers side by side, to compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)


def _numbers(body: bytes, n: int, place: int) -> np.ndarray:
    """The ``place``-th array of ``n`` numbers written by ``_planes``."""
    planes = np.frombuffer(body, np.uint8, 8 * n, 8 * n * place).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _pack(n: int, *arrays: np.ndarray) -> bytes:
    body = b"".join(a.tobytes() for a in arrays)
    return n.to_bytes(8, "little") + len(body).to_bytes(8, "little") + pa.compress(body, "zstd", asbytes=True)


def _unpack(blob: bytes) -> tuple[int, bytes]:
    return int.from_bytes(blob[:8], "little"), pa.decompress(blob[16:], int.from_bytes(blob[8:16], "little"), "zstd", asbytes=True)


class Suffixes:
    """The anchored suffixes of a few pieces (document, offset, bytes) of
    text, in the order of their documents."""

    def __init__(self, pieces: list[tuple[int, int, bytes]]):
        pieces = sorted(pieces, key=lambda piece: piece[:2])
        sizes = np.array([len(data) for _, _, data in pieces])
        self.text = np.frombuffer(b"".join(data for _, _, data in pieces), dtype=np.uint8)
        ends = np.cumsum(sizes)
        valid = np.ones(len(self.text), dtype=bool)
        for end in ends.tolist():
            valid[max(end - LENGTH + 1, 0) : end] = False
        self.anchor, self.lead, self.first, self.last = _anchors(self.text, valid)
        piece = np.searchsorted(ends, self.first, "right")
        self.doc = np.array([d for d, _, _ in pieces], dtype=np.int64)[piece]
        offsets = np.array([offset for _, offset, _ in pieces])
        self.start = self.first + (offsets - (ends - sizes))[piece]
        #: Whether other runs may hold more of the document.
        self.partial = ((offsets > 0) | (sizes > RUN_BYTES))[piece]


def _split(part: np.ndarray) -> Iterator[np.ndarray]:
    """Places of each part's entries, in their order."""
    order = np.argsort(part, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(part[order])) + 1)) if len(part) else iter(())


def _lead_hashes(suffixes: Suffixes, parts: int) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Yield a part's number with the hashes of leads, or with suffixes whose
    lead is already known to be in several documents. A lead that several
    documents of the run hold is sent once, for the smallest. If that document
    goes on in other runs, the largest is sent too: else the lead would seem to
    be in one document only, and its places in those runs would be left out."""
    order = np.argsort(suffixes.lead, kind="stable")
    lead, doc, start = suffixes.lead[order], suffixes.doc[order], suffixes.start[order]
    new = np.append(True, lead[1:] != lead[:-1])[: len(lead)]
    begin = np.flatnonzero(new)
    many = (doc[begin] != doc[np.append(begin[1:], len(lead)) - 1])[np.cumsum(new) - 1]
    if many.any():
        yield int(doc[0]) % parts, None, _pack(int(many.sum()), _planes(doc[many]), _planes(start[many]))
    last = np.append(new[1:], True)[: len(lead)]
    sent = new | ~many | (last & suffixes.partial[order][begin][np.cumsum(new) - 1])
    lead, doc, start = lead[sent], doc[sent], start[sent]
    part = (lead >> np.uint64(20)) % np.uint64(parts)
    for own in _split(part):
        step = np.diff(lead[own], prepend=np.uint64(0))
        yield int(part[own[0]]), _pack(len(own), _planes(step), _planes(doc[own]), _planes(start[own])), None


def _sorted_run(suffixes: Suffixes, chosen: np.ndarray, parts: int) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Sort the ``chosen`` suffixes and yield a part's number with its
    front-coded entries, or with strings that are already known to repeat a
    document of the same run."""
    doc, start = suffixes.doc[chosen], suffixes.start[chosen]
    rows = _entries(suffixes.text, suffixes.anchor[chosen], suffixes.first[chosen], suffixes.last[chosen])
    order = np.argsort(rows.view(f"S{WIDTH}").ravel(), kind="stable")
    rows, doc, start, lead = rows[order], doc[order], start[order], suffixes.lead[chosen][order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]
    known = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    if known.any():
        last = start[known] + rows[known, -1] - 1
        yield int(doc[0]) % parts, None, _pack(int(known.sum()), _planes(doc[known]), _planes(start[known]), _planes(last))
    rows, doc, start = rows[~known], doc[~known], start[~known]
    part = (lead[~known] >> np.uint64(20)) % np.uint64(parts)
    for own in _split(part):
        shared, rest = _front_code(rows[own])
        yield int(part[own[0]]), _pack(len(own), _planes(doc[own]), _planes(start[own]), shared, rest), None


class Run:
    """A decoded run: its entries as numbers, and the offset-value code of
    each against the entry before it."""

    def __init__(self, blob: bytes):
        n, body = _unpack(blob)
        self.doc, self.start = _numbers(body, n, 0).tolist(), _numbers(body, n, 1).tolist()
        shared = np.frombuffer(body, np.uint8, n, 16 * n)
        rows = _decode(shared, np.frombuffer(body, np.uint8, offset=17 * n))
        raw = rows.tobytes()
        self.entry = [raw[at : at + WIDTH] for at in range(0, len(raw), WIDTH)]
        following = np.append(rows, np.zeros((n, 1), np.uint8), axis=1)[np.arange(n), shared]
        self.code = [*((WIDTH - shared.astype(np.int64) << 8) + following).tolist(), END]


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, Run, int]]:
    """All entries in sorted order: the length of the prefix that an entry
    shares with the one before, its run and its place there."""
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * len(runs)

    def play(code: int, run: int, other_code: int, other: int) -> tuple[int, int, int, int]:
        """Winner and loser of two entries with equal codes."""
        if code == END:
            return code, run, other_code, other
        a, b = runs[run].entry[at[run]], runs[other].entry[at[other]]
        if a == b:
            return code, run, 0, other
        if a > b:
            run, other, a, b = other, run, b, a
        differing = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7 >> 3
        return code, run, (differing << 8) + b[WIDTH - differing], other

    # losers[node] holds the code and the run that lost there.
    losers: list[tuple[int, int]] = [(END, -1)] * leaves
    round_ = [(runs[k].code[0], k) if k < len(runs) else (END, -1) for k in range(leaves)]
    node = leaves
    while len(round_) > 1:
        winners = []
        node //= 2
        for k in range(0, len(round_), 2):
            (code, run), (other_code, other) = round_[k], round_[k + 1]
            if other_code < code:
                code, run, other_code, other = other_code, other, code, run
            elif other_code == code:
                code, run, other_code, other = play(code, run, other_code, other)
            losers[node + k // 2] = (other_code, other)
            winners.append((code, run))
        round_ = winners
    code, run = round_[0]
    while code != END:
        yield WIDTH - (code >> 8), runs[run], at[run]
        at[run] += 1
        code = runs[run].code[at[run]]
        node = (run + leaves) >> 1
        while node:
            other_code, other = losers[node]
            if other_code < code:
                losers[node] = (code, run)
                code, run = other_code, other
            elif other_code == code:
                code, run, other_code, other = play(code, run, other_code, other)
                losers[node] = (other_code, other)
            node >>= 1


def _repeats(group: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Document, first and last start of strings that a smaller document
    holds too, among entries (document, first start, entry) of one lead."""
    smallest: dict[bytes, int] = {}
    for doc, _, entry in group:
        smallest[entry] = min(doc, smallest.get(entry, doc))
    holder: dict[bytes, int] = {}
    strings: dict[bytes, list[bytes]] = {}
    for entry, doc in smallest.items():
        before, count = entry[-2] - 1, entry[-1]
        whole = entry[LENGTH + BEFORE - before : LENGTH + BEFORE] + entry[:LENGTH]
        strings[entry] = [whole[k : k + LENGTH] for k in range(count)]
        for string in strings[entry]:
            holder[string] = min(doc, holder.get(string, doc))
    for doc, start, entry in group:
        if smallest[entry] < doc:
            yield doc, start, start + entry[-1] - 1
        else:
            held = [holder[string] < doc for string in strings[entry]] + [False]
            begin = None
            for k, repeated in enumerate(held):
                if repeated and begin is None:
                    begin = k
                elif not repeated and begin is not None:
                    yield doc, start + begin, start + k - 1
                    begin = None


_SENT = "part bigint, entries binary, known binary"


def _batch(rows: Iterable[tuple[int, bytes | None, bytes | None]]) -> pa.RecordBatch:
    part, entries, known = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int64()), pa.array(entries, pa.binary()), pa.array(known, pa.binary())], ["part", "entries", "known"]
    )


def _pieces(doc: int, text: str | None) -> Iterator[tuple[int, int, bytes]]:
    """A text in pieces of bounded size, so that each string lies in one."""
    data = (text or "").encode()
    for offset in range(0, len(data) - LENGTH + 1, RUN_BYTES):
        yield doc, offset, data[offset : offset + RUN_BYTES + LENGTH - 1]


def _known(table: pa.Table, columns: int) -> list[np.ndarray]:
    """What tasks had found out before the exchange."""
    blobs = [_unpack(blob.as_py()) for blob in table["known"] if blob.is_valid]
    return [np.stack([_numbers(body, n, k) for k in range(columns)]) for n, body in blobs]


def shared_leads(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``start`` of the suffixes whose lead (by its hash) is in
    several documents."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for piece in _pieces(doc, text.as_py()):
                    pieces.append(piece)
                    held += len(piece[2])
                    if held >= RUN_BYTES:
                        yield _batch(_lead_hashes(Suffixes(pieces), parts))
                        pieces, held = [], 0
        if pieces:
            yield _batch(_lead_hashes(Suffixes(pieces), parts))

    def compare(table: pa.Table) -> pa.Table:
        runs = [np.zeros((3, 0), np.int64)]
        for n, body in (_unpack(blob.as_py()) for blob in table["entries"] if blob.is_valid):
            runs.append(np.stack([np.cumsum(_numbers(body, n, 0)), _numbers(body, n, 1), _numbers(body, n, 2)]))
        lead, doc, start = np.concatenate(runs, axis=1)
        order = np.lexsort((doc, lead))
        lead, doc, start = lead[order], doc[order], start[order]
        new = np.append(True, lead[1:] != lead[:-1])[: len(lead)]
        begin = np.flatnonzero(new)
        many = (doc[begin] != doc[np.append(begin[1:], len(lead)) - 1])[np.cumsum(new) - 1] if len(lead) else new
        found = np.concatenate([np.stack((doc[many], start[many])), *_known(table, 2)], axis=1)
        return pa.Table.from_arrays([pa.array(found[0]), pa.array(found[1].astype(np.int32))], ["doc_id", "start"])

    return docs.mapInArrow(send, _SENT).groupBy("part").applyInArrow(compare, "doc_id bigint, start int")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: every start (in bytes, both ends
    included) of a string that a document with a smaller id holds too."""
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / RUN_BYTES)

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> pa.RecordBatch:
            suffixes = Suffixes(pieces)
            # Documents have places in the run; a suffix is chosen by place and start.
            place = np.searchsorted(ids := np.unique(list(starts)), suffixes.doc)
            wanted = np.concatenate([(np.int64(k) << 32) + starts[doc] for k, doc in enumerate(ids.tolist())])
            return _batch(_sorted_run(suffixes, np.isin((place << 32) + suffixes.start, wanted), parts))

        pieces, starts, held = [], {}, 0
        for batch in batches:
            for doc, text, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["starts"]):
                if not own.is_valid:
                    continue
                for piece in _pieces(doc, text.as_py()):
                    pieces.append(piece)
                    starts[doc] = own.values.to_numpy()
                    held += len(piece[2])
                    if held >= RUN_BYTES:
                        yield run()
                        pieces, starts, held = [], {}, 0
        if pieces:
            yield run()

    def merge(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        group: list[tuple[int, int, bytes]] = []
        for shared, run, at in merge_runs([Run(blob.as_py()) for blob in table["entries"] if blob.is_valid]):
            if shared < LEAD:
                if len(group) > 1:
                    found.extend(_repeats(group))
                group = []
            group.append((run.doc[at], run.start[at], run.entry[at]))
        if len(group) > 1:
            found.extend(_repeats(group))
        columns = np.concatenate([np.array(found, dtype=np.int64).reshape(-1, 3).T, *_known(table, 3)], axis=1)
        return pa.Table.from_arrays(list(map(pa.array, columns)), ["doc_id", "first", "last"])

    leads = shared_leads(docs.where("doc_id IS NOT NULL"), parts).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    runs = docs.join(leads, "doc_id", "left").mapInArrow(sort_runs, _SENT)
    return runs.groupBy("part").applyInArrow(merge, "doc_id bigint, first bigint, last bigint")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of every document: the repeated
    stretches as an array of ``start`` and ``end`` in UTF-8 bytes."""
    places = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for places in batch["places"]:
                own: list[list[int]] = []
                for first, last in sorted((p["first"], p["last"]) for p in places.as_py() or ()):
                    if own and first <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], last + LENGTH)
                    else:
                        own.append([first, last + LENGTH])
                spans.append([{"start": start, "end": end} for start, end in own])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(spans, kind)], ["doc_id", "text", "spans"])

    joined = docs.select("doc_id", "text").join(places, "doc_id", "left")
    return joined.mapInArrow(unite, "doc_id bigint, text string, spans array<struct<start: bigint, end: bigint>>")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document its length, how much of it is repeated in how many
    stretches, and the SHA-256 of the remaining bytes."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, kept, at = (text.as_py() or "").encode(), hashlib.sha256(), 0
                for span in spans.as_py():
                    kept.update(data[at : span["start"]])
                    at = span["end"]
                kept.update(data[at:])
                removed = sum(span["end"] - span["start"] for span in spans.as_py())
                rows.append((len(data), removed, len(spans), kept.hexdigest()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return repeated_spans(docs).mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")

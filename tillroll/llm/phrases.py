"""Phrase collocations: words that stand together more often than alone.

Counting goes by levels, since a phrase can't be more frequent than its parts.
Frequent words come first. Pairs of them are counted by a hash, and phrases
all of whose pairs may be frequent are the candidates. A bit filter of fixed
size carries what is frequent from one level to the next; where it errs, it
only lets more candidates through.

The candidates are put into tries held as double arrays. Every task moves the
states of all words of its texts down a trie at once, word by word, and counts
how often each state is reached; the counts of the tasks add up.

Everything is counted per language, null being ``und``. Texts are lower-cased
from A to Z and cut into pieces at punctuation and line ends, and no phrase
crosses pieces. Null and empty texts have no words, repeated rows count again,
and an empty table gives no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import BLOCK, mix, span_codes
from tillroll.sources.storage import new_output_path

LONGEST = 4
FILTER_BITS = 26
#: The 40 leading bits of a code, by which pairs of words are counted.
PAIR_BITS = np.uint64((1 << 64) - (1 << 24))
#: Candidates of one trie, and characters of text that are read at once.
TRIE_SIZE, READ_AT_ONCE = 1_000_000, 1_000_000
#: Counts that a task sends in one row.
SHARD = 512
NO_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD, _CUT, _BLANK = range(3)
_KIND = np.full(256, _IN_WORD, dtype=np.uint8)
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _CUT
_KIND[list(b" \t")] = _BLANK
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of several texts: a code for each word of a language, the
    piece that it stands in, and where its bytes are."""

    def __init__(self, texts: list[str], languages: list[str]):
        encoded = [text.encode() for text in texts]
        sizes = np.array([len(text) for text in encoded], dtype=np.int64)
        self.data = _LOWER[np.frombuffer(b"\n".join(encoded), dtype=np.uint8)]
        kind = _KIND[self.data]
        inside = np.concatenate(([False], kind == _IN_WORD, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == _CUT, dtype=np.int32)[self.starts]
        text_ends = np.cumsum(sizes + 1)
        self.language = np.array([xxhash.xxh64_intdigest(name) for name in languages], dtype=np.uint64)
        self.text = np.searchsorted(text_ends, self.starts, "right")
        self.codes = mix(self._word_codes() ^ self.language[self.text])

    def _word_codes(self) -> np.ndarray:
        codes, at = np.zeros(len(self.starts), dtype=np.uint64), 0
        while at < len(codes):
            first = self.starts[at]
            upto = int(np.searchsorted(self.ends, first + BLOCK, "right"))
            if upto == at:
                # A single word that fills more than a block.
                codes[at] = xxhash.xxh64_intdigest(self.data[first : self.ends[at]])
                upto = at + 1
            else:
                block = self.data[first : self.ends[upto - 1]]
                codes[at:upto] = span_codes(block, self.starts[at:upto] - first, self.ends[at:upto] - first)
            at = upto
        return codes

    def spelled(self, places: np.ndarray) -> list[str]:
        return [self.data[i:j].tobytes().decode() for i, j in zip(self.starts[places], self.ends[places])]

    def same_piece(self, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words from each word on, as far as
        there is one, lies in one piece."""
        return self.piece[length - 1 :] == self.piece[: max(len(self.piece) - length + 1, 0)]

    def phrase_codes(self, length: int) -> np.ndarray:
        count = max(len(self.codes) - length + 1, 0)
        codes = np.zeros(count, dtype=np.uint64)
        for k in range(length):
            codes = mix(codes * _STEP + self.codes[k : k + count])
        return codes


def read_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """Words of the texts of ``batches`` (``lang``, ``text``), some texts at a
    time, with the texts' languages."""
    for batch in batches:
        texts, languages, size = [], [], 0
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts.append(text.as_py() or "")
            languages.append(NO_LANGUAGE if language is None else language)
            size += len(texts[-1])
            if size > READ_AT_ONCE:
                yield Words(texts, languages), languages
                texts, languages, size = [], [], 0
        if texts:
            yield Words(texts, languages), languages


def _counted(codes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Distinct codes with their counts and what ``columns`` hold for each."""
    _, first, times = np.unique(codes, return_index=True, return_counts=True)
    arrays = [pa.array(values[first]) for values in columns.values()]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(times)], [*columns, "n"])


def frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word`` (its code), ``spelling`` and ``n`` of all words that
    occur ``least`` times or more, and one row without a word per language
    that counts all its words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, totals = ["lang", "word", "spelling", "n"], Counter()
        for words, languages in read_words(batches):
            codes, first, times = np.unique(words.codes, return_index=True, return_counts=True)
            spoken = [languages[k] for k in words.text[first]]
            columns = [spoken, codes.view(np.int64), words.spelled(first), times]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], names)
            for language, n in zip(languages, np.bincount(words.text, minlength=len(languages)).tolist()):
                totals[language] += n
        spoken = [language for language, n in totals.items() if n]
        blank = pa.nulls(len(spoken), pa.int64()), pa.nulls(len(spoken), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(spoken, pa.string()), *blank, pa.array([totals[k] for k in spoken], pa.int64())], names)

    counted = texts.mapInArrow(count, "lang string, word bigint, spelling string, n bigint")
    summed = counted.groupBy("lang", "word", "spelling").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= least) | F.col("word").isNull())


def bit_filter(codes: DataFrame) -> np.ndarray:
    """One bit for each value of the leading bits of the codes in the only
    column: 8 MB, however many codes there are."""
    place = F.shiftrightunsigned(codes.columns[0], 64 - FILTER_BITS) + 1
    rows = codes.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    parts = rows.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        bits = np.frombuffer(bits.as_py(), dtype=np.uint8)
        out[(part - 1) * len(bits) : part * len(bits)] = bits
    return out


def _may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def frequent_pairs(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``pair``: codes of pairs of words that occur ``least`` times or more.

    Only the leading bits of the codes are sent. Pairs that agree in them are
    counted together, so a rare pair may pass, but no frequent one is lost.
    """
    known = texts.sparkSession.sparkContext.broadcast(bit_filter(words))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in read_words(batches):
            frequent = _may_hold(known.value, found.codes)
            pairs = found.phrase_codes(2)[found.same_piece(2) & frequent[1:] & frequent[:-1]]
            pairs &= PAIR_BITS
            yield _counted(pairs, pair=pairs.view(np.int64))

    counted = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select("pair")


def candidate_phrases(texts: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``w1`` to ``w4``: the words (codes, null after the last) of every phrase
    of two to four words whose pairs may all be frequent, except those that
    the texts don't hold ``least`` times."""
    known = texts.sparkSession.sparkContext.broadcast(bit_filter(pairs))
    names = [f"w{k}" for k in range(1, LONGEST + 1)]

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in read_words(batches):
            frequent = found.same_piece(2) & _may_hold(known.value, found.phrase_codes(2))
            phrases = frequent
            for length in range(2, LONGEST + 1):
                places = np.flatnonzero(phrases)
                batch = _counted(found.phrase_codes(length)[places], place=places)
                places = batch["place"].to_numpy()
                words = [pa.array(found.codes[places + k].view(np.int64)) for k in range(length)]
                missing = [pa.nulls(len(places), pa.int64())] * (LONGEST - length)
                yield pa.RecordBatch.from_arrays([*words, *missing, batch["n"]], [*names, "n"])
                # One word more, if the pair at the end may be frequent too.
                phrases = phrases[:-1] & frequent[length - 1 :]

    schema = ", ".join(f"{name} bigint" for name in names)
    counted = texts.mapInArrow(collect, f"{schema}, n bigint").groupBy(*names).agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select(*names)


class Trie:
    """Phrases as a double array. From the state ``s``, word number ``w``
    leads to the place ``base[s] + w``; if that one's ``check`` is ``s``, its
    ``state`` comes next. State 0 is the root, the single words follow it, then
    longer phrases, whose words are in ``path``."""

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row of word codes for each phrase, with 0 after
        its last word. The beginnings of phrases are added."""
        self.words = np.unique(phrases[phrases != 0])
        number = np.where(phrases != 0, np.searchsorted(self.words, phrases), -1)
        size = len(self.words) + 1
        self.base = np.zeros(size, np.int32)
        state, room = number[:, 0] + 1, _Room(size)
        places, parents, paths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [phrases[:0]]
        for level in range(1, phrases.shape[1]):
            kept = number[:, level] >= 0
            number, state, phrases = number[kept], state[kept], phrases[kept]
            steps, example, back = np.unique(state * size + number[:, level], return_index=True, return_inverse=True)
            parent, word = np.divmod(steps, size)
            families, first = np.unique(parent, return_index=True)
            self.base[families] = room.place(word, first)
            places.append(self.base[parent] + word)
            parents.append(parent)
            paths.append(np.where(np.arange(phrases.shape[1]) <= level, phrases[example], 0))
            state = len(self.base) + back.reshape(-1)
            self.base = np.pad(self.base, (0, len(steps)))
        self.path, place = np.concatenate(paths), np.concatenate(places)
        # Wherever a state looks for a word, there is something to check.
        self.check = np.full(room.size + size, -1, dtype=np.int32)
        self.state = np.zeros(room.size + size, dtype=np.int32)
        self.check[place] = np.concatenate(parents)
        self.state[place] = np.arange(size, len(self.base))

    def count(self, codes: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """How often each phrase of ``path`` begins at any word of a text."""
        place = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        number = np.where(self.words[place] == codes, place, -1)
        at = np.flatnonzero(number >= 0)
        state = number[at] + 1
        reached = [state[:0]]
        for step in range(1, self.path.shape[1]):
            going = at + step < len(codes)
            at, state = at[going], state[going]
            going = (number[at + step] >= 0) & (piece[at + step] == piece[at])
            at, state = at[going], state[going]
            after = self.base[state] + number[at + step]
            going = self.check[after] == state
            at, state = at[going], self.state[after[going]]
            reached.append(state)
        return np.bincount(np.concatenate(reached), minlength=len(self.base))[-len(self.path) :]


class _Room:
    """Finds places for the children of states in a growing double array."""

    def __init__(self, size: int):
        self.taken = np.ones(size, dtype=bool)
        self.full = self.size = size
        self.rng = np.random.default_rng(0)

    def place(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A base for each family of children, the largest families first.
        ``words`` are the word numbers of all children, family by family in
        ascending order, and ``first`` is where each family begins."""
        sizes = np.diff(first, append=len(words))
        bases = np.zeros(len(first), dtype=np.int64)
        # Part of the array stays free, so that families soon find room.
        self.taken = np.pad(self.taken, (0, len(words) + int(words.max(initial=0)) + 1))
        several = np.flatnonzero(sizes > 1)
        for family in several[np.argsort(-sizes[several], kind="stable")].tolist():
            shape = words[first[family] : first[family] + sizes[family]]
            bases[family] = self._fit(shape - shape[0]) - shape[0]
        only = np.flatnonzero(sizes == 1)
        free = self.full + np.flatnonzero(~self.taken[self.full :])[: len(only)]
        self.taken[free] = True
        bases[only] = free - words[first[only]]
        self.size = int(np.flatnonzero(self.taken)[-1]) + 1
        return bases

    def _fit(self, shape: np.ndarray) -> int:
        """A place where a family of this shape finds room, by trying some."""
        while True:
            tried = self.rng.integers(self.full, len(self.taken) - shape[-1], 32)
            fits = np.flatnonzero(~self.taken[tried[:, None] + shape].any(axis=1))
            if len(fits):
                at = int(tried[fits[0]])
                self.taken[at + shape] = True
                return at
            self.taken = np.pad(self.taken, (0, len(self.taken) // 64 + 1))


def count_phrases(texts: DataFrame, candidates: DataFrame, size: int = TRIE_SIZE) -> DataFrame | None:
    """``w1`` to ``w4`` and ``n``: how often the texts hold each candidate of
    two words or more; None without candidates.

    The candidates are dealt by their first word to tries of about ``size``
    phrases, 50 MB each, and each trie takes a pass over the texts.
    """
    names, counts = candidates.columns, None
    tries = -(-candidates.count() // size)
    for number in range(tries):
        part = candidates.where(F.pmod(F.xxhash64("w1"), F.lit(tries)) == number).toArrow()
        columns = [part[name].fill_null(0).to_numpy().view(np.uint64) for name in names]
        shared = texts.sparkSession.sparkContext.broadcast(Trie(np.column_stack(columns)))

        def count(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            total = np.zeros(len(trie.path), dtype=np.int64)
            for words, _ in read_words(batches):
                total += trie.count(words.codes, words.piece)
            shards = -(-len(total) // SHARD)
            ends = pa.array(np.arange(shards + 1) * SHARD, pa.int32())
            counts = pa.ListArray.from_arrays(ends, pa.array(np.pad(total, (0, shards * SHARD - len(total)))))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shards)), counts], ["shard", "counts"])

        def add(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                counts = batch["counts"].flatten().to_numpy().reshape(-1, SHARD)
                for shard, part in zip(batch["shard"].to_pylist(), counts):
                    sums[shard] = sums.get(shard, 0) + part
            for shard, total in sums.items():
                path = shared.value.path[shard * SHARD : (shard + 1) * SHARD]
                columns = [pa.array(column.view(np.int64), mask=column == 0) for column in np.ascontiguousarray(path.T)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total[: len(path)])], [*names, "n"])

        schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
        shards = texts.mapInArrow(count, "shard bigint, counts array<bigint>")
        counted = shards.repartition("shard").mapInArrow(add, schema).where("n > 0")
        counts = counted if counts is None else counts.union(counted)
    return counts


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, trie_size: int = TRIE_SIZE) -> DataFrame:
    """The phrases of two to four words that stand together most firmly:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    the first ``most`` of each language.

    ``a`` is how often the phrase occurs, at least ``least`` times; ``l`` and
    ``r`` are the counts of its two parts at the cut where they stick together
    least, ``n`` all words of the language. The score is two million times
    ``a / (l + r)``, so a million means that the parts never occur apart.
    Phrases that mostly occur inside a longer one (80% or more) are left out.
    """
    spark = docs.sparkSession
    texts = docs.select("lang", "text")
    stored = new_output_path(spark, "frequent-words")
    frequent_words(texts, least).write.parquet(stored)
    known = spark.read.parquet(stored)
    words = known.where("word IS NOT NULL")
    # The phrases are few; they are kept, as each trie reads them.
    kept = new_output_path(spark, "candidate-phrases")
    candidate_phrases(texts, frequent_pairs(texts, words.select("word"), least), least).write.parquet(kept)
    counts = count_phrases(texts, spark.read.parquet(kept), trie_size)
    single = words.select("lang", F.array("spelling").alias("words"), "n")
    if counts is None:
        phrases = single.where("false")
    else:
        for name in counts.columns[:-1]:
            spelled = words.select(F.col("word").alias(name), F.struct("lang", "spelling").alias(f"{name}_word"))
            counts = counts.join(spelled, name, "left")
        spelled = F.array_compact(F.array(*(f"w{k}_word.spelling" for k in range(1, LONGEST + 1))))
        phrases = counts.where(F.col("n") >= least).select("w1_word.lang", spelled.alias("words"), "n")
    table = new_output_path(spark, "phrase-counts")
    phrases.write.parquet(table)
    phrases = spark.read.parquet(table)
    totals = known.where("word IS NULL").select("lang", F.col("n").alias("total"))
    return _ranked(phrases, phrases.union(single), totals, most)


def _ranked(phrases: DataFrame, counts: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """Score ``phrases`` (``lang``, ``words``, ``n``) by the counts of their
    parts. Sums and products are decimals, which don't overflow."""
    size = F.size("words")
    a, left, right = (F.col(name).cast("decimal(20,0)") for name in ("a", "l", "r"))
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("words").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = parts.withColumn("score", F.floor(a * F.lit(2_000_000) / (left + right)).cast("bigint"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")

    lengths = F.sequence(F.lit(2), size - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    inside = phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), "n")
    longer = inside.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    own = scored.join(longer, ["lang", "words"], "left")
    covered = F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 >= a * 80, F.lit(False))
    phrase = F.array_join("words", " ").alias("phrase")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.where(~covered).select("lang", phrase, "a", "l", "r", "score").withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )

"""Named queries over the text tables.

Every function takes ``(spark, tables_dir)`` for a folder of Parquet tables
``documents``, ``labels``, ``pages`` and ``benchmark``, and returns one row per
document, page or piece. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    decontamination,
    fingerprints,
    html_text,
    near_duplicates,
    packing,
    phrases,
    pseudonyms,
    quality,
    repeated_passages,
    toxicity,
    warc,
)
from tillroll.sources.storage import new_output_path
from tillroll.sources.tables import read_table


def byte_level_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the tokenizer folder."""
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), byte_level_ranks())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity probability for every document; a fifth of the ids, chosen
    by checksum, is held out of the training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity_model(docs, labels, where=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether it is good
    enough to train on."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return quality.judge_quality(docs, quality.fit_quality_model(docs, labels))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and kind of
    each page's record."""
    pages = warc.mark_revisits(read_table(spark, tables_dir, "pages"))
    records = warc.read_archives(warc.write_archives(pages, new_output_path(spark, "archives")))

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_texts(read_table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of documents before it, and
    a checksum of the rest."""
    return repeated_passages.repeat_digests(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most firmly."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how near it is to those of an
    edited text and of the next document."""
    return fingerprints.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the two vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.vocabulary_alignment(
        read_table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )

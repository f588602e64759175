"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``,
works on all documents that the step before it kept, and returns a table that
``run`` writes and reads again before the next step. All steps but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, near_duplicates, packing, pseudonyms, quality
from tillroll.llm.queries import byte_level_ranks
from tillroll.sources.storage import new_output_path
from tillroll.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack(docs, byte_level_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``."""
    table = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, table, tables_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table

"""Typed input tables stored as Parquet.

A table named ``name`` lives at ``<folder>/<name>.parquet``. Reading is lazy:
Catalyst prunes the columns a job does not use and pushes its filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

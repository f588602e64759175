"""Raw ``#``-delimited text input: scanning, strict parsing and quarantine.

Customer and sales lines are read as plain text (one ``value`` per line),
never with a CSV reader, which would honour quotes. Each line is classified
once by column expressions; the strict parsers fail the job on the first bad
line, and the classifiers return every line with the reason it is bad, so a
job can set bad lines aside and go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.guards import require
from tillroll.functions.lines import (
    customer_line_columns,
    customer_line_reason,
    sale_line_columns,
    sale_line_reason,
)


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files (a file, a folder or a glob) as ``value``, with
    the file each came from as ``source_file``."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))


def classify_sale_lines(lines: DataFrame) -> DataFrame:
    """All columns of ``lines`` plus ``epoch_s``, ``customer_id``, ``amount``
    and ``reason`` (null for a valid line)."""
    return lines.select("*", *sale_line_columns("value"), sale_line_reason("value").alias("reason"))


def classify_customer_lines(lines: DataFrame) -> DataFrame:
    """All columns of ``lines`` plus ``customer_id``, ``address``, ``state``
    and ``reason`` (null for a valid line)."""
    return lines.select("*", *customer_line_columns("value"), customer_line_reason("value").alias("reason"))


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Typed sales ``epoch_s, customer_id, amount`` from a ``value`` column.
    Any malformed line fails the job; nothing is skipped or repaired."""
    checked = require(
        lines,
        sale_line_reason("value").isNull(),
        F.concat(F.lit("malformed sales line: "), F.coalesce(F.col("value"), F.lit("<null>"))),
    )
    return checked.select(*sale_line_columns("value"))


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Customers ``customer_id, address, state`` from a ``value`` column.
    Any malformed line fails the job, whether or not that customer bought."""
    checked = require(
        lines,
        customer_line_reason("value").isNull(),
        F.concat(F.lit("malformed customer line: "), F.coalesce(F.col("value"), F.lit("<null>"))),
    )
    return checked.select(*customer_line_columns("value"))


def valid_sale_lines(feed: DataFrame) -> DataFrame:
    """Valid lines of a sales feed with ``source_file`` and ``line_no``."""
    return (
        classify_sale_lines(feed)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", "epoch_s", "customer_id", "amount")
    )


def sale_line_rejects(feed: DataFrame) -> DataFrame:
    """Invalid lines of a sales feed with the reason each fails."""
    return (
        classify_sale_lines(feed)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "value", "reason")
    )


def valid_customer_lines(feed: DataFrame) -> DataFrame:
    """Valid lines of a customer feed with ``source_file`` and ``line_no``."""
    return (
        classify_customer_lines(feed)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", "customer_id", "address", "state")
    )


def customer_line_rejects(feed: DataFrame) -> DataFrame:
    """Invalid lines of a customer feed with the reason each fails."""
    return (
        classify_customer_lines(feed)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "value", "reason")
    )

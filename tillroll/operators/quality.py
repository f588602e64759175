"""Operators that watch the raw feeds: bad lines, unknown customers and
repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import customer_line_reason, sale_line_reason
from tillroll.operators.enrich import fits_broadcast


def feed_quality_summary(customer_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """``feed, source_file, lines, bad_lines`` per landed file of both feeds
    (``customer`` and ``sale``); bad lines are those a strict parse rejects."""

    def per_file(feed: DataFrame, name: str, reason) -> DataFrame:
        return feed.select(
            F.lit(name).alias("feed"), "source_file", reason.isNotNull().cast("bigint").alias("_bad")
        )

    both = per_file(customer_feed, "customer", customer_line_reason("value")).unionByName(
        per_file(sales_feed, "sale", sale_line_reason("value"))
    )
    return both.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_bad").cast("bigint").alias("bad_lines")
    )


def unknown_customer_sales(valid_sales: DataFrame, valid_customers: DataFrame) -> DataFrame:
    """Valid sales lines whose ``customer_id`` matches no valid customer
    line (exact text).

    The distinct ids of the sales (reduced map-side, so a hot customer is one
    row per task) are anti-joined with the known ids; the unknown ids found
    are materialized once and, when their measured size allows, broadcast to
    pick the sales lines, so the sales themselves are never shuffled.
    Otherwise the sales are anti-joined with the known ids directly.
    """
    known = valid_customers.select("customer_id").distinct()
    unknown_ids = (
        valid_sales.select("customer_id").distinct().join(known, "customer_id", "left_anti").checkpoint(eager=True)
    )
    if fits_broadcast(unknown_ids):
        picked = valid_sales.join(F.broadcast(unknown_ids), "customer_id", "left_semi")
    else:
        picked = valid_sales.join(known, "customer_id", "left_anti")
    return picked.select(*valid_sales.columns)


def repeated_lines(valid_sales_feed: DataFrame) -> DataFrame:
    """``value, occurrences, files`` for line texts found two or more times
    among valid sales lines.

    Two-level aggregation: per (text, file) first, then per text, so a text
    repeated a huge number of times is reduced map-side and spread over
    files before it meets a single task.
    """
    per_file = valid_sales_feed.groupBy("value", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    per_text = per_file.groupBy("value").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return per_text.where(F.col("occurrences") >= 2)

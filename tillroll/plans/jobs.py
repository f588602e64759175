"""Whole jobs: from inputs to a rollup, a written report or a stored table.

Each job builds one plan per output, which Spark runs when the output is
written or collected; small measuring jobs run first where a join strategy
depends on a size. Jobs take DataFrames and paths and never change the
session's configuration.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.calendar import has_calendar, wall_clock
from tillroll.functions.render import LAYOUTS
from tillroll.operators.aggregate import (
    monthly_buyers,
    sales_rollup,
    state_hour_sales,
    wrapped_rollup,
)
from tillroll.operators.enrich import attach_state, fits_broadcast
from tillroll.operators.lookup import customer_state_lookup, customer_states
from tillroll.operators.quality import unknown_customer_sales
from tillroll.operators.report import render_lines, write_report
from tillroll.sources.lines import (
    classify_customer_lines,
    classify_sale_lines,
    parse_customer_lines,
    parse_sale_lines,
    scan_lines,
)
from tillroll.sources.report_io import publish, refuse_existing, staged
from tillroll.sources.snapshots import MergedTable

ROLLUP_SCHEMA = StructType(
    [
        StructField("grain", StringType()),
        StructField("state", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("sales", LongType()),
    ]
)

LOOKUP_SCHEMA = StructType([StructField("customer_id", StringType()), StructField("state", StringType())])


def rollup_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored five-grain rollup at ``root``: totals add up per group."""
    return MergedTable(spark, root, ROLLUP_SCHEMA, ["grain", "state", "year", "month", "day", "hour"], {"sales": "sum"})


def lookup_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored customer lookup at ``root``: each id keeps its greatest
    state, so files may be merged in any order."""
    return MergedTable(spark, root, LOOKUP_SCHEMA, ["customer_id"], {"state": "max"})


def state_hours(
    customers: DataFrame, sales: DataFrame, tz: str | Column = "UTC", on_missing: str = "error"
) -> DataFrame:
    """Hour-grain state totals. The join strategy is chosen by measuring the
    customer records, a safe upper bound of the lookup's size that needs no
    shuffle to compute."""
    strategy = "broadcast" if fits_broadcast(customer_states(customers)) else "shuffle"
    return state_hour_sales(sales, customer_state_lookup(customers), tz, on_missing, strategy=strategy)


def rollup(
    customers: DataFrame,
    sales: DataFrame,
    tz: str | Column = "UTC",
    on_missing: str = "error",
    wrap_int32: bool = False,
) -> DataFrame:
    """Five-grain state totals of ``sales`` (``epoch_s, customer_id,
    amount``) with states from ``customers`` (``customer_id`` and ``address``
    or ``state``)."""
    out = sales_rollup(state_hours(customers, sales, tz, on_missing))
    return wrapped_rollup(out) if wrap_int32 else out


def report(
    customers: DataFrame,
    sales: DataFrame,
    path: str,
    layout: str = "legacy",
    tz: str | Column = "UTC",
    wrap_int32: bool = False,
    on_missing: str = "error",
) -> DataFrame:
    """Write the sorted text report of ``rollup`` to ``path`` and return
    it as ``line_no, line``."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    refuse_existing(sales.sparkSession, path)
    totals = rollup(customers, sales, tz=tz, on_missing=on_missing, wrap_int32=wrap_int32)
    return write_report(render_lines(totals, layout), path)


def report_from_lines(
    customer_lines: DataFrame,
    sales_lines: DataFrame,
    path: str,
    layout: str = "legacy",
    tz: str | Column = "UTC",
    wrap_int32: bool = False,
) -> DataFrame:
    """The strict text job: parse customer and sales lines (``value``),
    failing on any malformed line or any sale of an unknown customer, and
    write the report. Nothing is written when the job fails."""
    refuse_existing(sales_lines.sparkSession, path)
    # Checked here and now: joined with few or no sales, the customers and
    # their checks could be dropped from the plan.
    customers = parse_customer_lines(customer_lines).checkpoint(eager=True)
    sales = parse_sale_lines(sales_lines)
    return report(customers, sales, path, layout=layout, tz=tz, wrap_int32=wrap_int32)


def run_report(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    output_path: str,
    layout: str = "legacy",
    tz: str = "UTC",
    wrap_int32: bool = False,
) -> DataFrame:
    """The text job on text files: headerless ``#``-delimited customer and
    sales files in, the sorted report folder out."""
    return report_from_lines(
        scan_lines(spark, customers_path),
        scan_lines(spark, sales_path),
        output_path,
        layout=layout,
        tz=tz,
        wrap_int32=wrap_int32,
    )


def feed_customers(customer_feed: DataFrame) -> DataFrame:
    """Valid customer lines of a raw feed: ``source_file, line_no,
    customer_id, address, state``."""
    return (
        classify_customer_lines(customer_feed)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", "customer_id", "address", "state")
    )


def feed_sales(sales_feed: DataFrame) -> DataFrame:
    """Valid sales lines of a raw feed: ``source_file, line_no, epoch_s,
    customer_id, amount``."""
    return (
        classify_sale_lines(sales_feed)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", "epoch_s", "customer_id", "amount")
    )


def known_feed_sales(customer_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Valid sales lines of customers with a valid customer line, with the
    greatest state over that customer's lines; lines of unknown customers
    are left out."""
    lookup = customer_state_lookup(feed_customers(customer_feed))
    return attach_state(feed_sales(sales_feed), lookup, on_missing="drop", split_hot=True).select(
        "source_file", "line_no", "epoch_s", "customer_id", "amount", "state"
    )


def feed_rollup(customer_feed: DataFrame, sales_feed: DataFrame, tz: str | Column = "UTC") -> DataFrame:
    """Five-grain totals over valid sales lines of known customers, without
    those whose time is beyond any calendar."""
    sales = feed_sales(sales_feed).where(has_calendar("epoch_s")).select("epoch_s", "customer_id", "amount")
    return rollup(feed_customers(customer_feed), sales, tz=tz, on_missing="drop")


def quarantine(customer_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Every line set aside from the raw feeds, in one table:
    ``kind, source_file, line_no, value, reason``. ``kind`` is
    ``customer_rejects`` or ``sale_rejects`` (malformed lines, with the
    failing check as reason, or ``epoch_range`` for a time beyond any calendar) or ``unknown_customer_sales`` (valid sales lines
    whose customer has no valid line, reason ``unknown_customer``)."""
    cust = classify_customer_lines(customer_feed)
    reason = F.coalesce("reason", F.when(~has_calendar("epoch_s"), F.lit("epoch_range")))
    sale = classify_sale_lines(sales_feed).withColumn("reason", reason)
    cols = ["source_file", "line_no", "value", "reason"]
    customer_rejects = cust.where(F.col("reason").isNotNull()).select(F.lit("customer_rejects").alias("kind"), *cols)
    sale_rejects = sale.where(F.col("reason").isNotNull()).select(F.lit("sale_rejects").alias("kind"), *cols)
    good_customers = cust.where(F.col("reason").isNull()).select("customer_id")
    good_sales = sale.where(F.col("reason").isNull()).select("source_file", "line_no", "value", "customer_id")
    unknown = unknown_customer_sales(good_sales, good_customers).select(
        F.lit("unknown_customer_sales").alias("kind"),
        "source_file",
        "line_no",
        "value",
        F.lit("unknown_customer").alias("reason"),
    )
    return customer_rejects.unionByName(sale_rejects).unionByName(unknown)


def quarantined_report(
    customer_feed: DataFrame,
    sales_feed: DataFrame,
    out_root: str,
    tz: str | Column = "UTC",
    layout: str = "legacy",
) -> DataFrame:
    """The text report that never fails on bad input.

    Writes the set-aside lines to ``<out_root>/quarantine`` (Parquet,
    partitioned by ``kind``; see ``quarantine``) in one job, then the report
    folder ``<out_root>/report``; returns the report as ``line_no, line``.
    ``out_root`` appears only when both are complete, so they always speak of
    the same feeds, and must not exist before.
    """
    with staged(sales_feed.sparkSession, out_root) as root:
        publish(quarantine(customer_feed, sales_feed), f"{root}/quarantine", partition_by=["kind"])
        totals = feed_rollup(customer_feed, sales_feed, tz=tz)
        return write_report(render_lines(totals, layout), f"{root}/report")


def merge_sales_batch(
    table: MergedTable,
    batch_sales: DataFrame,
    lookup: DataFrame,
    batch_id: str,
    tz: str | Column = "UTC",
) -> bool:
    """Add one batch of sales to a stored rollup; False when the batch was
    merged before. An unknown customer fails the merge and stores nothing."""
    if table.contains(batch_id):
        return False
    return table.commit(sales_rollup(state_hour_sales(batch_sales, lookup, tz)), batch_id)


def receipt_periods(sales: DataFrame, period: str = "month") -> list[tuple[str, datetime, datetime]]:
    """``(batch_id, start, end)`` of every UTC ``day``, ``month`` or
    ``quarter`` in which sales were received, in order. One row per period
    is collected, a list bounded by the time span, not by the data."""
    if period not in ("day", "month", "quarter"):
        raise ValueError("period must be day, month or quarter")
    wall = wall_clock(F.unix_seconds(F.col("received_at")))
    starts = (
        sales.select(F.year(wall).alias("y"), F.month(wall).alias("m"), F.dayofmonth(wall).alias("d"))
        .distinct()
        .collect()
        if period == "day"
        else sales.select(F.year(wall).alias("y"), F.month(wall).alias("m")).distinct().collect()
    )
    if any(r["y"] is None for r in starts):
        raise ValueError("some sales have no received_at, so they belong to no batch")
    periods = set()
    for r in starts:
        if period == "day":
            start = datetime(r["y"], r["m"], r["d"], tzinfo=timezone.utc)
            periods.add((start.strftime("%Y-%m-%d"), start, start + timedelta(days=1)))
        else:
            months = 3 if period == "quarter" else 1
            first = (r["m"] - 1) // months * months + 1
            start = datetime(r["y"], first, 1, tzinfo=timezone.utc)
            nxt = first + months
            end = datetime(r["y"] + (nxt > 12), (nxt - 1) % 12 + 1, 1, tzinfo=timezone.utc)
            label = f"{r['y']:04d}-Q{(first - 1) // 3 + 1}" if period == "quarter" else start.strftime("%Y-%m")
            periods.add((label, start, end))
    return sorted(periods, key=lambda p: p[1])


#: Batch ids of a backfill, each followed by an instant in microseconds: all
#: sales received up to it, or those received at it.
RECEIVED_UNTIL, RECEIVED_AT = "received until ", "received at "


def merged_until(table: MergedTable) -> tuple[int | None, list[str]]:
    """The last instant whose sales a backfill has merged, and the batches
    that hold the sales of that instant alone."""
    instants: dict[int, list[str]] = {}
    for batch_id in table.batches():
        for prefix in (RECEIVED_UNTIL, RECEIVED_AT):
            if batch_id.startswith(prefix):
                alone = instants.setdefault(int(batch_id.removeprefix(prefix).split()[0]), [])
                alone += [batch_id] if prefix == RECEIVED_AT else []
    last = max(instants, default=None)
    return last, instants.get(last, [])


def receipt_batches(sales: DataFrame, period: str) -> Iterator[tuple[str, DataFrame]]:
    """``sales`` (with ``received_at``) in batches of one receipt period each,
    in order, with their ids. The newest instant comes last, as a batch of its
    own, since more sales may still land with it. Each batch is a
    ``received_at`` range, which the Parquet scan prunes by row-group
    statistics."""
    received = F.col("received_at")
    newest = sales.agg(F.max(F.unix_micros(received))).first()[0]
    for _, start, end in receipt_periods(sales, period):
        until = min(int(end.timestamp()) * 1_000_000, newest) - 1
        batch = sales.where((received >= F.lit(start)) & (received <= F.timestamp_micros(F.lit(until))))
        yield f"{RECEIVED_UNTIL}{until}", batch
    if newest is not None:
        yield f"{RECEIVED_AT}{newest}", sales.where(received == F.timestamp_micros(F.lit(newest)))


def backfill_rollup(
    spark: SparkSession,
    customers: DataFrame,
    sales: DataFrame,
    table_root: str,
    period: str = "month",
    tz: str | Column = "UTC",
) -> MergedTable:
    """Replay ``sales`` (with ``received_at``) into the stored rollup at
    ``table_root`` one receipt period at a time, in order, as the batches
    would have landed. The table records how far it has merged, and the next
    run goes on from there, also within a period. Sales that have landed since
    with the very instant merged last are found by comparing that instant's
    totals with the stored ones. The lookup is checkpointed once and shared by
    all batches."""
    table = rollup_table(spark, table_root)
    lookup = customer_state_lookup(customers).checkpoint(eager=True)
    last, alone = merged_until(table)
    if last is not None:
        received, instant = F.col("received_at"), F.timestamp_micros(F.lit(last))
        if alone:
            again = sales.where(received == instant).select("epoch_s", "customer_id", "amount")
            totals = sales_rollup(state_hour_sales(again, lookup, tz))
            more = _unmerged_totals(totals, table.read_batches(alone)).checkpoint()
            if not more.isEmpty():
                table.commit(more, f"{alone[0]} {len(alone)}")
        sales = sales.where(received > instant)
    for batch_id, batch in receipt_batches(sales, period):
        merge_sales_batch(table, batch.select("epoch_s", "customer_id", "amount"), lookup, batch_id, tz)
    return table


def _unmerged_totals(totals: DataFrame, merged: DataFrame) -> DataFrame:
    """What is missing in ``merged`` to equal ``totals``, both rollups; a
    group that is missing altogether counts even with a total of zero."""
    keys = ["grain", "state", "year", "month", "day", "hour"]
    both = totals.select(*keys, "sales").union(merged.select(*keys, -F.col("sales")))
    differences = both.groupBy(*keys).agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("found"))
    return differences.where((F.col("sales") != 0) | (F.col("found") == 1)).drop("found")


def buyers_table(spark: SparkSession, root: str) -> MergedTable:
    """The stored buyers at ``root``: a sketch of the distinct customer ids
    per state and UTC month. Sketches of any groups can be united, so the
    table answers for any set of months without the sales."""
    schema = spark.createDataFrame([], "state string, year int, month int, buyers binary").schema
    return MergedTable(spark, root, schema, ["state", "year", "month"], {"buyers": "sketch"})


def backfill_buyers(
    spark: SparkSession, customers: DataFrame, sales: DataFrame, table_root: str, period: str = "month"
) -> MergedTable:
    """Replay ``sales`` (with ``received_at``) into the stored buyers, like
    ``backfill_rollup``. A sketch doesn't change when it takes in a customer
    again, so the instant merged last is simply read once more."""
    table = buyers_table(spark, table_root)
    lookup = customer_state_lookup(customers).checkpoint(eager=True)
    last, alone = merged_until(table)
    if last is not None:
        received, instant = F.col("received_at"), F.timestamp_micros(F.lit(last))
        if alone:
            table.commit(monthly_buyers(sales.where(received == instant), lookup), f"{alone[0]} {len(alone)}")
        sales = sales.where(received > instant)
    for batch_id, batch in receipt_batches(sales, period):
        if not table.contains(batch_id):
            table.commit(monthly_buyers(batch, lookup), batch_id)
    return table


def merge_customer_file(table: MergedTable, lines: DataFrame, batch_id: str, quarantine_root: str) -> bool:
    """Merge one landed customer file (``source_file, line_no, value``) into
    the stored lookup. A state is replaced only by a greater one, so files
    may arrive in any order. Bad lines go to ``<quarantine_root>/<batch>``."""
    if table.contains(batch_id):
        return False
    classified = classify_customer_lines(lines)
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason")
    publish(rejects, f"{quarantine_root}/{_safe(batch_id)}", if_complete="skip")
    good = classified.where(F.col("reason").isNull()).select("customer_id", "state")
    return table.commit(good, batch_id)


def _safe(name: str) -> str:
    """A folder name for a batch id that may hold slashes."""
    return hashlib.sha1(name.encode("utf-8")).hexdigest()


def upsert_customer_files(spark: SparkSession, customer_feed: DataFrame, table_root: str) -> MergedTable:
    """Merge every landed file of a customer feed into the stored lookup at
    ``table_root``, one ``source_file`` at a time; merged files are skipped."""
    table = lookup_table(spark, table_root)
    files = [r["source_file"] for r in customer_feed.select("source_file").distinct().orderBy("source_file").collect()]
    for name in files:
        merge_customer_file(table, customer_feed.where(F.col("source_file") == name), name, f"{table_root}/rejects")
    return table

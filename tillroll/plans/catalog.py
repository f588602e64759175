"""Named queries over a folder of Parquet tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. The
tables are ``shoppers`` (customer records: ``customer_id``, ``address``, ...),
``purchases`` (``epoch_s``, ``customer_id``, ``amount``, ``received_at``),
``shopper_feed`` and ``purchase_feed`` (raw landed lines: ``source_file``,
``line_no``, ``value``) and ``shopper_exports`` (raw lines of whole exports of
the customer file, with their ``export_date``). Queries that write (reports, stored tables,
streams) write to fresh folders under the session's shared checkpoint
folder, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import executor_zone
from tillroll.operators import aggregate, buying, enrich, exports, lookup, quality
from tillroll.operators.report import render_lines, report_differences, write_report
from tillroll.plans import jobs
from tillroll.plans.restated import RestatedRollup, restate_by_exports
from tillroll.sources import lines as text
from tillroll.sources.report_io import publish, read_report_lines, report_rows
from tillroll.sources.storage import new_output_path
from tillroll.sources.tables import read_table
from tillroll.streaming.deliveries import LINE_SCHEMA as DELIVERY_SCHEMA, start_first_deliveries
from tillroll.streaming.hourly import hourly_table, start_hourly_sales
from tillroll.streaming.intake import start_sale_line_intake
from tillroll.streaming.rollup import rollup_table, start_rollup_stream

LOCAL_ZONE = "America/Los_Angeles"


def _shoppers(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "shoppers").select("customer_id", "address")


def _purchases(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "purchases").select("epoch_s", "customer_id", "amount")


def _shopper_feed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "shopper_feed").select("source_file", "line_no", "value")


def _purchase_feed(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "purchase_feed").select("source_file", "line_no", "value")


def _state_hours(spark: SparkSession, d: str, tz="UTC") -> DataFrame:
    return jobs.state_hours(_shoppers(spark, d), _purchases(spark, d), tz=tz)


# Totals per grain and the rollup ------------------------------------------------


def sales_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per state and UTC hour."""
    return aggregate.sales_by_grain(_state_hours(spark, tables_dir), "hour")


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per state and UTC day."""
    return aggregate.sales_by_grain(_state_hours(spark, tables_dir), "day")


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per state and UTC month."""
    return aggregate.sales_by_grain(_state_hours(spark, tables_dir), "month")


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per state and UTC year."""
    return aggregate.sales_by_grain(_state_hours(spark, tables_dir), "year")


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time total sales per state (not a running total)."""
    return aggregate.sales_by_grain(_state_hours(spark, tables_dir), "state")


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-grain state totals in one typed table, UTC, 64-bit sums."""
    return jobs.rollup(_shoppers(spark, tables_dir), _purchases(spark, tables_dir))


def sales_rollup_wrapped_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup with totals wrapped to signed 32 bits, as a 32-bit
    accumulator would leave them."""
    return jobs.rollup(_shoppers(spark, tables_dir), _purchases(spark, tables_dir), wrap_int32=True)


def sales_rollup_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup bucketed by wall-clock time in America/Los_Angeles."""
    return jobs.rollup(_shoppers(spark, tables_dir), _purchases(spark, tables_dir), tz=LOCAL_ZONE)


def sales_rollup_executor_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup bucketed in each executor JVM's default time zone, as jobs
    that name no zone bucket it; results depend on the machines."""
    return jobs.rollup(_shoppers(spark, tables_dir), _purchases(spark, tables_dir), tz=executor_zone())


def union_of_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five per-grain totals stacked; equals the rollup."""
    return aggregate.union_of_grains(_state_hours(spark, tables_dir))


def grain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and grand total per grain of the rollup."""
    return aggregate.grain_totals(sales_rollup(spark, tables_dir))


def rollup_overflow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows whose total does not fit 32 bits, with the wrapped value."""
    return aggregate.overflow_rows(sales_rollup(spark, tables_dir))


def approx_active_customers_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per state and UTC month (HyperLogLog++)."""
    return aggregate.approx_active_customers(
        _purchases(spark, tables_dir), lookup.customer_state_lookup(_shoppers(spark, tables_dir))
    )


def late_sales_by_state_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and UTC day of sale: sales, how many and how much landed
    more than 48 hours after their hour ended, and the longest delay."""
    purchases = read_table(spark, tables_dir, "purchases").select("epoch_s", "customer_id", "amount", "received_at")
    return aggregate.late_sales_by_state_day(purchases, lookup.customer_state_lookup(_shoppers(spark, tables_dir)))


# Sales and customers -----------------------------------------------------------


def sale_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its UTC year, month, day and hour."""
    return enrich.add_calendar(_purchases(spark, tables_dir))


def sale_calendar_parts_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its wall-clock parts in America/Los_Angeles."""
    return enrich.add_calendar(_purchases(spark, tables_dir), LOCAL_ZONE)


def customer_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale keyed by customer and UTC year, not summed."""
    return enrich.customer_year_sales(_purchases(spark, tables_dir))


def customer_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One state per customer id: the greatest over its records."""
    return lookup.customer_state_lookup(_shoppers(spark, tables_dir))


def conflicting_customer_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids whose records disagree on the state."""
    return lookup.conflicting_customer_states(_shoppers(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer ids with at least one sale."""
    return lookup.active_customers(_purchases(spark, tables_dir))


def active_customer_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of customers who bought."""
    return lookup.active_customer_states(_shoppers(spark, tables_dir), _purchases(spark, tables_dir))


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without any sale, with their state."""
    return lookup.inactive_customers(_shoppers(spark, tables_dir), _purchases(spark, tables_dir))


def nonstandard_state_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records whose state is not two upper-case letters."""
    return lookup.nonstandard_state_customers(_shoppers(spark, tables_dir))


def attach_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its customer's state; an unknown customer fails."""
    return enrich.sales_with_state(
        _purchases(spark, tables_dir), lookup.customer_state_lookup(_shoppers(spark, tables_dir))
    )


def cumulative_state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per state with their running total and the same month a
    year earlier."""
    return buying.running_state_sales(sales_by_month(spark, tables_dir))


def top_customers_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest sales per state and UTC year."""
    return buying.top_customers(_purchases(spark, tables_dir), lookup.customer_state_lookup(_shoppers(spark, tables_dir)))


def buying_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spells of buying, which end after 30 days without a
    sale."""
    return buying.buying_spells(_purchases(spark, tables_dir))


def refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the sale of the 90 days before that it takes back."""
    return buying.refund_matches(_purchases(spark, tables_dir))


# Customer exports ----------------------------------------------------------------


def _export_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_states(read_table(spark, tables_dir, "shopper_exports"))


def customer_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose state differs from that in the export before."""
    return exports.state_changes(_export_states(spark, tables_dir))


def sales_by_state_then_and_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per year, the buyers' state at the time and their present one."""
    sales = text.valid_sale_lines(_purchase_feed(spark, tables_dir))
    return exports.sales_then_and_now(sales, _export_states(spark, tables_dir))


def rollup_restated_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rollup and carry sales to their customers' new states with
    each export of the customer file."""
    root = new_output_path(spark, "restated_rollup")
    RestatedRollup(spark, root).add_sales(text.valid_sale_lines(_purchase_feed(spark, tables_dir)), "purchase_feed")
    return restate_by_exports(spark, root, read_table(spark, tables_dir, "shopper_exports")).read()


# Raw feeds ---------------------------------------------------------------------


def valid_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed raw sales lines, typed."""
    return text.valid_sale_lines(_purchase_feed(spark, tables_dir))


def valid_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed raw customer lines with their state."""
    return text.valid_customer_lines(_shopper_feed(spark, tables_dir))


def parse_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse of the whole sales feed; any malformed line fails."""
    return text.parse_sale_lines(_purchase_feed(spark, tables_dir))


def parse_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse of the whole customer feed; any malformed line fails."""
    return text.parse_customer_lines(_shopper_feed(spark, tables_dir)).select("customer_id", "state")


def sale_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed raw sales lines with the reason each fails, written to a
    quarantine table."""
    rejects = text.sale_line_rejects(_purchase_feed(spark, tables_dir))
    return spark.read.parquet(publish(rejects, new_output_path(spark, "sale_line_rejects")))


def customer_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed raw customer lines with the reason each fails, written to a
    quarantine table."""
    rejects = text.customer_line_rejects(_shopper_feed(spark, tables_dir))
    return spark.read.parquet(publish(rejects, new_output_path(spark, "customer_line_rejects")))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and malformed lines per landed file of both feeds."""
    return quality.feed_quality_summary(_shopper_feed(spark, tables_dir), _purchase_feed(spark, tables_dir))


def unknown_customer_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales lines of customers with no valid customer line."""
    return quality.unknown_customer_sales(
        text.valid_sale_lines(_purchase_feed(spark, tables_dir)),
        text.valid_customer_lines(_shopper_feed(spark, tables_dir)),
    )


def repeated_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales line texts that occur more than once."""
    feed = text.classify_sale_lines(_purchase_feed(spark, tables_dir))
    return quality.repeated_lines(feed.where(F.col("reason").isNull()).select("source_file", "value"))


def attach_state_drop_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales lines of known customers with their state."""
    return jobs.known_feed_sales(_shopper_feed(spark, tables_dir), _purchase_feed(spark, tables_dir))


def feed_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-grain totals over valid sales lines of known customers."""
    return jobs.feed_rollup(_shopper_feed(spark, tables_dir), _purchase_feed(spark, tables_dir))


# Reports -----------------------------------------------------------------------


def render_report_lines_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows as report lines, year rows with their extra field."""
    return render_lines(sales_rollup(spark, tables_dir), "legacy")


def render_report_lines_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows as report lines of exactly six fields."""
    return render_lines(sales_rollup(spark, tables_dir), "aligned")


def state_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict text job over the raw feeds' lines: fails on any
    malformed line or unknown customer, else writes the sorted report."""
    return jobs.report_from_lines(
        _shopper_feed(spark, tables_dir).select("value"),
        _purchase_feed(spark, tables_dir).select("value"),
        new_output_path(spark, "state_sales_report"),
    )


def state_sales_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted text report from the typed tables."""
    return jobs.report(
        _shoppers(spark, tables_dir), _purchases(spark, tables_dir), new_output_path(spark, "report")
    )


def state_sales_report_aligned_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted text report in the six-field layout."""
    return jobs.report(
        _shoppers(spark, tables_dir),
        _purchases(spark, tables_dir),
        new_output_path(spark, "report_aligned"),
        layout="aligned",
    )


def state_sales_report_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted text report with America/Los_Angeles calendar parts."""
    return jobs.report(
        _shoppers(spark, tables_dir),
        _purchases(spark, tables_dir),
        new_output_path(spark, "report_local"),
        tz=LOCAL_ZONE,
    )


def state_sales_report_wrapped_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted text report with totals wrapped to 32 bits."""
    return jobs.report(
        _shoppers(spark, tables_dir),
        _purchases(spark, tables_dir),
        new_output_path(spark, "report_wrapped"),
        wrap_int32=True,
    )


def state_sales_report_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-feed report that sets bad lines and unknown customers aside."""
    return jobs.quarantined_report(
        _shopper_feed(spark, tables_dir),
        _purchase_feed(spark, tables_dir),
        new_output_path(spark, "quarantined_report"),
    )


def parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the legacy report from the tables and read it back as rows."""
    path = new_output_path(spark, "report_readback")
    jobs.report(_shoppers(spark, tables_dir), _purchases(spark, tables_dir), path)
    return report_rows(read_report_lines(spark, path))


def report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the exact report and the report with 32-bit wrapped totals from
    the tables, read both back, and list the rows whose totals differ: the
    rows an old 32-bit report got wrong."""
    shoppers, purchases = _shoppers(spark, tables_dir), _purchases(spark, tables_dir)
    exact, wrapped = new_output_path(spark, "report_exact"), new_output_path(spark, "report_wrapped")
    totals = jobs.rollup(shoppers, purchases).checkpoint()
    write_report(render_lines(totals), exact)
    write_report(render_lines(aggregate.wrapped_rollup(totals)), wrapped)
    return report_differences(read_report_lines(spark, exact), read_report_lines(spark, wrapped))


# Stored tables and streams ------------------------------------------------------


def incremental_rollup_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the sales into a stored rollup one receipt quarter at a time."""
    purchases = read_table(spark, tables_dir, "purchases").select("epoch_s", "customer_id", "amount", "received_at")
    table = jobs.backfill_rollup(
        spark, _shoppers(spark, tables_dir), purchases, new_output_path(spark, "rollup_table"), period="quarter"
    )
    return table.read()


def stored_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep sketches of each month's buyers in a stored table, batch by batch,
    and estimate from it the distinct buyers of each month and the eleven
    before it."""
    purchases = read_table(spark, tables_dir, "purchases").select("epoch_s", "customer_id", "received_at")
    table = jobs.backfill_buyers(
        spark, _shoppers(spark, tables_dir), purchases, new_output_path(spark, "buyers_table"), period="quarter"
    )
    return aggregate.buyers_of_last_months(table.read(), 12).withColumnRenamed("buyers", "buyers_12_months")


def customer_lookup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each landed customer file into a stored lookup."""
    table = jobs.upsert_customer_files(
        spark, _shopper_feed(spark, tables_dir), new_output_path(spark, "lookup_table")
    )
    return table.read()


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a table that is stored as one file or as a folder of files."""
    schema = read_table(spark, tables_dir, name).schema
    # A stream takes a single file only by a pattern, here one that matches just its name.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def streaming_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the rollup current from a stream of purchases; returns the
    stored table once everything available has been consumed."""
    root = new_output_path(spark, "rollup_stream")
    query = start_rollup_stream(_stream(spark, tables_dir, "purchases"), _shoppers(spark, tables_dir), root)
    query.awaitTermination()
    return rollup_table(spark, root)


def streaming_sale_line_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed sales lines into a typed table and a quarantine from a
    stream; returns the typed table once everything has been consumed."""
    root = new_output_path(spark, "sale_intake")
    typed, rejects = start_sale_line_intake(
        _stream(spark, tables_dir, "purchase_feed"), f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint"
    )
    typed.awaitTermination()
    rejects.awaitTermination()
    return spark.read.parquet(f"{root}/typed")


def streaming_hourly_sales_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly state totals from a stream of purchases, counting only sales
    received within 48 hours of the hour's end; later ones go aside."""
    root = new_output_path(spark, "hourly_stream")
    totals, late = start_hourly_sales(_stream(spark, tables_dir, "purchases"), _shoppers(spark, tables_dir), root)
    totals.awaitTermination()
    late.awaitTermination()
    return hourly_table(spark, root)


def streaming_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass every landed sale on once, however often its file is sent again;
    returns the passed lines once everything available has been consumed."""
    root = new_output_path(spark, "first_deliveries")
    for query in start_first_deliveries(_stream(spark, tables_dir, "purchase_feed"), root):
        query.awaitTermination()
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{root}/sales")

"""Customer exports: which state each customer had, and when.

An export is all lines with one ``export_date``, whatever files they landed
in. A customer's state in an export is the greatest over the valid lines with
that id, as in the customer lookup. A customer missing from an export keeps
the state of the last one that has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.lines import classify_customer_lines

# Unix seconds of the UTC years 1 to 9999, which a date column can hold.
FIRST_DATED_SECOND, LAST_DATED_SECOND = -62_135_596_800, 253_402_300_799


def is_dated(epoch_s: str | Column) -> Column:
    """True for instants in the UTC years 1 to 9999."""
    return (F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s).between(FIRST_DATED_SECOND, LAST_DATED_SECOND)


def export_states(exports: DataFrame) -> DataFrame:
    """``export_date, customer_id, state``: the state of every customer in
    every export (``export_date, value``) that has them. Invalid lines are
    ignored."""
    return (
        classify_customer_lines(exports.select("export_date", "value"))
        .where(F.col("reason").isNull())
        .groupBy("export_date", "customer_id")
        .agg(F.max("state").alias("state"))
    )


def state_changes(states: DataFrame) -> DataFrame:
    """``export_date, customer_id, previous_date, old_state, new_state`` where
    a customer's state differs from that in the latest earlier export that
    has them. A customer has at most one row per export in ``states``, so no
    window is large."""
    before = Window.partitionBy("customer_id").orderBy("export_date")
    compared = states.select(
        "export_date",
        "customer_id",
        F.lag("export_date").over(before).alias("previous_date"),
        F.lag("state").over(before).alias("old_state"),
        F.col("state").alias("new_state"),
    )
    # The first export of a customer has no old state and gives no row.
    return compared.where(F.col("old_state") != F.col("new_state"))


def sales_then_and_now(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Sales per UTC year, the buyer's state at the time and their latest
    state: ``year, state_then, state_now, customers, sale_lines, sales``.

    The state at the time is that of the latest export dated on or before the
    sale's UTC day, or of the customer's first export if there is none. Sales
    of customers in no export, and those without a date, are left out.

    Sales are summed per customer and day before they meet the customers'
    histories, so a customer with a third of all sales joins one row per day;
    each history is an array with one entry per export.
    """
    day = F.floor(F.col("epoch_s") / F.lit(86_400)).cast("int")
    daily = (
        sales.where(is_dated("epoch_s"))
        .groupBy("customer_id", day.alias("day_no"))
        .agg(F.count(F.lit(1)).alias("sale_lines"), F.sum("amount").alias("sales"))
    )
    histories = states.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("export_date").alias("day_no"), "state"))).alias("history")
    )
    known = F.filter("history", lambda entry: entry["day_no"] <= F.col("day_no"))
    entry = F.when(F.size(known) > 0, F.element_at(known, -1)).otherwise(F.element_at("history", 1))
    placed = daily.join(histories, "customer_id").select(
        "customer_id",
        F.year(F.date_from_unix_date("day_no")).alias("year"),
        entry["state"].alias("state_then"),
        F.element_at("history", -1)["state"].alias("state_now"),
        "sale_lines",
        "sales",
    )
    groups = ["year", "state_then", "state_now"]
    per_customer = placed.groupBy("customer_id", *groups).agg(
        F.sum("sale_lines").alias("sale_lines"), F.sum("sales").alias("sales")
    )
    return per_customer.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sale_lines").alias("sale_lines"), F.sum("sales").alias("sales")
    )

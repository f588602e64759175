"""How customers buy: top customers, running totals, spells and refunds.

A single customer, such as a house account for counter sales, may hold a large
share of all rows. Each operator therefore sums or counts rows before a
customer's rows meet in one task, so that what meets there is bounded by the
time span and not by the number of sales.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns
from tillroll.operators.enrich import attach_state

DAY_S = 86_400


def running_state_sales(monthly: DataFrame) -> DataFrame:
    """``state, year, month, sales`` plus ``running_sales`` (the state's total
    from its first month up to this one) and ``year_before_sales`` (the same
    month a year earlier, null if it has no row) from monthly totals."""
    months = F.col("year") * F.lit(12) + F.col("month")
    by_month = Window.partitionBy("state").orderBy(months)
    return monthly.select(
        "state",
        "year",
        "month",
        "sales",
        F.sum("sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("running_sales"),
        F.max("sales").over(by_month.rangeBetween(-12, -12)).alias("year_before_sales"),
    )


def top_customers(sales: DataFrame, lookup: DataFrame, most: int = 10) -> DataFrame:
    """``state, year, position, customer_id, sales``: the ``most`` customers
    with the greatest totals per state and UTC year. Equal totals are ordered
    by id, ascending.

    Totals per customer and year come first. Spark keeps at most ``most`` rows
    per state and year in each task before they are exchanged, since the
    filter is on a row number.
    """
    yearly = (
        sales.select("customer_id", calendar_columns("epoch_s")[0], "amount")
        .groupBy("customer_id", "year")
        .agg(F.sum("amount").alias("sales"))
    )
    ranking = Window.partitionBy("state", "year").orderBy(F.desc("sales"), "customer_id")
    ranked = attach_state(yearly, lookup).withColumn("position", F.row_number().over(ranking))
    return ranked.where(F.col("position") <= most).select("state", "year", "position", "customer_id", "sales")


def buying_spells(sales: DataFrame, gap_s: int = 30 * DAY_S) -> DataFrame:
    """``customer_id, first_epoch_s, last_epoch_s, sale_lines, sales`` per
    spell of buying. A spell ends when no sale follows within less than
    ``gap_s`` seconds.

    Sales less than ``gap_s`` apart belong together, so time is first cut into
    stretches of that length, each inside one spell. Only one row per customer
    and stretch is exchanged and put in order.
    """
    totals = [
        F.min("first_epoch_s").alias("first_epoch_s"),
        F.max("last_epoch_s").alias("last_epoch_s"),
        F.sum("sale_lines").alias("sale_lines"),
        F.sum("sales").alias("sales"),
    ]
    stretch = (F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(gap_s))) / F.lit(gap_s)
    stretches = (
        sales.select(
            "customer_id",
            stretch.cast("bigint").alias("stretch"),
            F.col("epoch_s").alias("first_epoch_s"),
            F.col("epoch_s").alias("last_epoch_s"),
            F.lit(1).cast("bigint").alias("sale_lines"),
            F.col("amount").cast("bigint").alias("sales"),
        )
        .groupBy("customer_id", "stretch")
        .agg(*totals)
    )
    by_time = Window.partitionBy("customer_id").orderBy("stretch")
    begins = F.col("first_epoch_s") - F.lag("last_epoch_s").over(by_time) >= gap_s
    numbered = stretches.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0)))
    numbered = numbered.withColumn("spell", F.sum("begins").over(by_time))
    return numbered.groupBy("customer_id", "spell").agg(*totals).drop("spell")


def refund_matches(sales: DataFrame, within_s: int = 90 * DAY_S) -> DataFrame:
    """Each refund (a negative amount) with the sale it takes back:
    ``customer_id, amount, refund_epoch_s, sale_epoch_s``, the last null when
    there is none.

    A refund takes back a sale of the same customer and the opposite amount,
    made 1 to ``within_s`` seconds before it. Refunds are served in the order
    of time, each with the oldest sale that is still free. Serving the oldest
    first leaves as few refunds as possible without a sale.

    Sales that no refund of their customer and amount could take back are left
    out before anything is put in order, and rows of one second are counted
    together. The rest is dealt out by customer and amount, so a house account
    is spread over tasks, and each task reads its rows in the order of time
    and holds only the free sales of the last ``within_s`` seconds.
    """
    rows = sales.where(F.col("amount") != 0).select(
        "customer_id",
        F.abs(F.col("amount").cast("bigint")).alias("size"),
        "epoch_s",
        (F.col("amount") > 0).alias("is_sale"),
    )
    # A refund comes before a sale of the same second, which it can't take back.
    key = ["customer_id", "size"]
    refunds = rows.where(~F.col("is_sale"))
    wanted = rows.where("is_sale").join(refunds.select(*key).distinct(), key, "left_semi")
    counted = refunds.unionByName(wanted).groupBy(*key, "epoch_s", "is_sale").agg(F.count(F.lit(1)).alias("copies"))
    ordered = counted.repartition(*key).sortWithinPartitions(*key, "epoch_s", "is_sale")

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("customer_id", pa.string()), ("size", pa.int64()), ("refund_epoch_s", pa.int64())]
            + [("sale_epoch_s", pa.int64()), ("copies", pa.int64())]
        )
        known, free = None, deque()
        for batch in batches:
            found = []
            for customer, size, at, is_sale, copies in zip(*(column.to_pylist() for column in batch.columns)):
                if (customer, size) != known:
                    known, free = (customer, size), deque()
                while free and free[0][0] < at - within_s:
                    free.popleft()
                if is_sale:
                    free.append([at, copies])
                    continue
                while copies and free:
                    taken = min(copies, free[0][1])
                    found.append((customer, size, at, free[0][0], taken))
                    copies -= taken
                    free[0][1] -= taken
                    if not free[0][1]:
                        free.popleft()
                if copies:
                    found.append((customer, size, at, None, copies))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    pairs = ordered.mapInArrow(
        match, "customer_id string, size bigint, refund_epoch_s bigint, sale_epoch_s bigint, copies bigint"
    )
    return pairs.select(
        "customer_id",
        (-F.col("size")).cast("int").alias("amount"),
        "refund_epoch_s",
        "sale_epoch_s",
        F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"),
    ).drop("copy")

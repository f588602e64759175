"""Sales totals by state at five time grains.

The grains are ``hour`` (state, year, month, day, hour), ``day``, ``month``,
``year`` and ``state`` (all time). Totals are exact 64-bit sums; only groups
with a sale appear, a zero total is kept, and there is no grand total.

Plan shape of the rollup, built to stay balanced at any scale. First the
customer lookup is measured (one small aggregation job); then:

* When it fits the session's broadcast threshold, it is broadcast and every
  sale gets its state in the scan's own tasks. Sales are summed per state
  and hour map-side, so only partial state-hour totals are shuffled; sales
  are never shuffled and a hot customer costs nothing extra.
* Otherwise sales are first summed per customer and local hour. The partial
  aggregate runs map-side, so a customer holding a third of all sales
  contributes at most one row per hour per task to the shuffle, and the
  shuffle join with the lookup sees at most one row per (customer, hour):
  no join partition can hold more than a customer's hours.

Either way the five grains come from one grouping-sets aggregation over the
state-hour totals, so ``Expand`` multiplies only state-hour rows, never
sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import CALENDAR_PARTS, calendar_columns, hour_number, hour_parts
from tillroll.functions.render import wrap_int32
from tillroll.operators.enrich import JOIN_STRATEGIES, attach_state, fits_broadcast

GRAINS = ("hour", "day", "month", "year", "state")

# Calendar parts kept at each grain.
GRAIN_PARTS = {
    "hour": ("year", "month", "day", "hour"),
    "day": ("year", "month", "day"),
    "month": ("year", "month"),
    "year": ("year",),
    "state": (),
}

ROLLUP_COLUMNS = ("grain", "state", "year", "month", "day", "hour", "sales")

_INT32_MIN = -(1 << 31)
_INT32_MAX = (1 << 31) - 1


def customer_hour_sales(sales: DataFrame, tz: str | Column = "UTC") -> DataFrame:
    """``customer_id, hour_no, sales``: sales summed per customer and local
    hour number (see ``hour_number``) in zone ``tz``."""
    return (
        sales.select("customer_id", "amount", hour_number("epoch_s", tz).alias("hour_no"))
        .groupBy("customer_id", "hour_no")
        .agg(F.sum("amount").alias("sales"))
    )


def state_hour_sales(
    sales: DataFrame,
    lookup: DataFrame,
    tz: str | Column = "UTC",
    on_missing: str = "error",
    strategy: str = "auto",
) -> DataFrame:
    """``state, year, month, day, hour, sales``: the hour grain, from sales
    (``epoch_s, customer_id, amount``) and a one-row-per-id lookup.

    ``strategy`` is ``"auto"`` (measure the lookup), ``"broadcast"`` or
    ``"shuffle"`` (pre-aggregate per customer-hour, then shuffle-join).
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    if strategy == "auto":
        strategy = "broadcast" if fits_broadcast(lookup) else "shuffle"
    if strategy == "broadcast":
        rows = sales.select(
            "customer_id", F.col("amount").cast("bigint").alias("sales"), hour_number("epoch_s", tz).alias("hour_no")
        )
        hourly = attach_state(rows, lookup, on_missing, broadcast=True)
    else:
        hourly = attach_state(customer_hour_sales(sales, tz), lookup, on_missing, broadcast=False)
    totals = hourly.groupBy("state", "hour_no").agg(F.sum("sales").alias("sales"))
    return totals.select("state", *hour_parts("hour_no"), "sales")


def sales_by_grain(state_hours: DataFrame, grain: str) -> DataFrame:
    """Totals of one grain: ``state``, the grain's calendar parts, ``sales``."""
    if grain not in GRAIN_PARTS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if grain == "hour":
        return state_hours.select("state", *CALENDAR_PARTS, "sales")
    keys = ("state", *GRAIN_PARTS[grain])
    return state_hours.groupBy(*keys).agg(F.sum("sales").alias("sales"))


def _as_rollup_rows(df: DataFrame, grain: str | Column, measures: tuple[str, ...] = ("sales",)) -> DataFrame:
    g = F.lit(grain) if isinstance(grain, str) else grain
    cols = [g.alias("grain"), F.col("state")]
    for part in CALENDAR_PARTS:
        cols.append(F.col(part) if part in df.columns else F.lit(None).cast("int").alias(part))
    return df.select(*cols, *measures)


def sales_rollup(state_hours: DataFrame, measures: tuple[str, ...] = ("sales",)) -> DataFrame:
    """All five grains in one table, ``grain, state, year, month, day, hour,
    sales``, with the calendar parts outside a grain null. ``measures`` names
    the columns that are summed.

    One aggregation over grouping sets; ``grouping_id`` over (state, year,
    month, day, hour) is 0, 1, 3, 7 and 15 for hour, day, month, year and
    state.
    """
    sets = [["state", *GRAIN_PARTS[g]] for g in GRAINS]
    totals = state_hours.groupingSets(sets, "state", *CALENDAR_PARTS).agg(
        *[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("_gid")
    )
    gid = F.col("_gid")
    grain = (
        F.when(gid == 0, "hour")
        .when(gid == 1, "day")
        .when(gid == 3, "month")
        .when(gid == 7, "year")
        .when(gid == 15, "state")
    )
    return _as_rollup_rows(totals, grain, measures)


def union_of_grains(state_hours: DataFrame) -> DataFrame:
    """The five per-grain totals stacked, equal to ``sales_rollup`` row for
    row. The shared state-hour input is one exchange that Spark reuses."""
    parts = [_as_rollup_rows(sales_by_grain(state_hours, g), g) for g in GRAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wrapped_rollup(rollup: DataFrame) -> DataFrame:
    """The rollup with totals wrapped to signed 32 bits."""
    return rollup.withColumn("sales", wrap_int32("sales"))


def grain_totals(rollup: DataFrame) -> DataFrame:
    """Per grain: ``groups`` (rows) and ``total`` (sum of sales)."""
    return rollup.groupBy("grain").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("sales").cast("bigint").alias("total")
    )


def overflow_rows(rollup: DataFrame) -> DataFrame:
    """Rollup rows whose total is outside 32 bits, with the ``wrapped``
    value a 32-bit accumulator would give."""
    outside = (F.col("sales") < F.lit(_INT32_MIN)) | (F.col("sales") > F.lit(_INT32_MAX))
    return rollup.where(outside).withColumn("wrapped", wrap_int32("sales"))


def approx_active_customers(
    sales: DataFrame, lookup: DataFrame, error: float = 0.01, tz: str | Column = "UTC"
) -> DataFrame:
    """``state, year, month, active_customers``: the number of distinct
    buying customers per state and month, estimated with HyperLogLog++
    (``approx_count_distinct``).

    ``error`` is the largest relative standard error, so by default a row is
    off by 5% only beyond five standard deviations; small groups are counted
    almost exactly. A task ships one sketch of a few kilobytes per group it
    saw, and hash aggregation holds them without sorting the sales.
    With a broadcastable lookup no sale or customer id is shuffled;
    otherwise sales are reduced to distinct (customer, month) pairs map-side
    before the shuffle join. An estimate is never below 1.
    """
    parts = calendar_columns("epoch_s", tz)[:2]
    rows = sales.select("customer_id", *parts)
    if fits_broadcast(lookup):
        monthly = attach_state(rows, lookup, broadcast=True)
    else:
        monthly = attach_state(rows.distinct(), lookup, broadcast=False)
    estimate = F.approx_count_distinct("customer_id", error).cast("double")
    return monthly.groupBy("state", "year", "month").agg(F.greatest(estimate, F.lit(1.0)).alias("active_customers"))


#: Binary logarithm of a buyers sketch's size: a standard error of 0.8%, in at
#: most 16 KB per group.
SKETCH_BITS = 14


def monthly_buyers(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """``state, year, month, buyers``: a sketch of the distinct customers who
    bought, per state and UTC month. Each task sends one row per customer and
    month, or one sketch per group if the lookup can be broadcast."""
    rows = sales.select("customer_id", *calendar_columns("epoch_s")[:2])
    broadcast = fits_broadcast(lookup)
    placed = attach_state(rows if broadcast else rows.distinct(), lookup, broadcast=broadcast)
    return placed.groupBy("state", "year", "month").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def buyers_of_last_months(monthly: DataFrame, months: int = 12) -> DataFrame:
    """``state, year, month, buyers``: the estimated number of distinct buyers
    in each month of ``monthly`` (see ``monthly_buyers``) and the ``months - 1``
    calendar months before it."""
    month_no = F.col("year") * F.lit(12) + F.col("month") - F.lit(1)
    later = monthly.select("state", month_no.alias("month_no"), "buyers", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"))
    united = (
        later.groupBy("state", (F.col("month_no") + F.col("later")).alias("month_no"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"), F.min("later").alias("later"))
        .where(F.col("later") == 0)
    )
    year = F.floor(F.col("month_no") / F.lit(12)).cast("int")
    return united.select("state", year.alias("year"), (F.pmod("month_no", F.lit(12)) + F.lit(1)).cast("int").alias("month"), "buyers")


def late_sales_by_state_day(
    sales: DataFrame, lookup: DataFrame, close_after_s: int = 48 * 3600
) -> DataFrame:
    """How late sales land, per state and UTC day of sale: ``sales`` (count),
    ``late_sales`` and ``late_amount`` (sales received more than
    ``close_after_s`` seconds after the end of their UTC hour, the ones an
    hourly stream that closes at that delay sets aside) and
    ``max_delay_s`` (longest wait from the end of the sale's hour to its
    receipt, in whole seconds).

    Sales are reduced per customer and day map-side before the state join.
    """
    hour_end = F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(3600)) + F.lit(3600)
    delay = F.unix_seconds(F.col("received_at")) - hour_end
    late = F.unix_micros(F.col("received_at")) > (hour_end + F.lit(close_after_s)) * F.lit(1_000_000)
    day_no = ((F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(86400))) / F.lit(86400)).cast("bigint")
    per_customer = (
        sales.select("customer_id", day_no.alias("day_no"), delay.alias("delay"), late.alias("late"), "amount")
        .groupBy("customer_id", "day_no")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if("late").alias("late_sales"),
            F.sum(F.when(F.col("late"), F.col("amount").cast("bigint")).otherwise(F.lit(0).cast("bigint"))).alias(
                "late_amount"
            ),
            F.max("delay").alias("max_delay_s"),
        )
    )
    per_state = (
        attach_state(per_customer, lookup)
        .groupBy("state", "day_no")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("late_sales").cast("bigint").alias("late_sales"),
            F.sum("late_amount").cast("bigint").alias("late_amount"),
            F.max("max_delay_s").cast("bigint").alias("max_delay_s"),
        )
    )
    day = F.date_from_unix_date(F.col("day_no").cast("int"))
    return per_state.select(
        "state",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        "sales",
        "late_sales",
        "late_amount",
        "max_delay_s",
    )

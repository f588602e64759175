"""Sale-side operators: calendar parts and the customer's state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_columns
from tillroll.functions.guards import require

ON_MISSING = ("error", "drop")
JOIN_STRATEGIES = ("auto", "broadcast", "shuffle")

# Bytes a lookup row takes in a broadcast hash relation beyond its text:
# row header, two string offsets and hash-table slots.
LOOKUP_ROW_OVERHEAD = 48


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes, as
    Spark reads it (-1 when broadcasting is switched off)."""
    return int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def lookup_bytes(lookup: DataFrame) -> int:
    """Measured size of a frame as a broadcast relation: the UTF-8 bytes of
    its string columns, 8 bytes per other column and a fixed overhead per
    row. One aggregation job, reduced map-side."""
    widths = [
        F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.typeName() == "string" else F.lit(8)
        for f in lookup.schema.fields
    ]
    row = F.lit(LOOKUP_ROW_OVERHEAD)
    for w in widths:
        row = row + w
    size = lookup.select(F.sum(row).alias("bytes")).first()["bytes"]
    return int(size or 0)


def fits_broadcast(lookup: DataFrame) -> bool:
    """True when the measured size of ``lookup`` is within the session's
    broadcast threshold, so every executor can hold a copy. Measuring a
    frame that holds at least the lookup's rows (such as the customer
    records it is reduced from) gives a safe upper bound without a shuffle."""
    limit = broadcast_limit(lookup.sparkSession)
    return limit >= 0 and lookup_bytes(lookup) <= limit


def add_calendar(sales: DataFrame, tz: str | Column = "UTC") -> DataFrame:
    """Sales plus ``year, month, day, hour`` of ``epoch_s`` in zone ``tz``."""
    return sales.select("*", *calendar_columns("epoch_s", tz))


def customer_year_sales(sales: DataFrame) -> DataFrame:
    """``customer_id, year, amount``: one row per sale keyed by customer
    and UTC year, not summed."""
    year = calendar_columns("epoch_s")[0]
    return sales.select("customer_id", year, "amount")


# Rows per customer above which a shuffle join splits that customer's rows
# over several tasks.
HOT_CUSTOMER_ROWS = 5_000_000

# Bytes of hot customers that may be broadcast, whatever the session's own
# threshold: room for some 3 million of them, or 15 trillion sales.
HOT_SET_BYTES = 256 << 20


def hot_customers(rows: DataFrame, min_rows: int = HOT_CUSTOMER_ROWS) -> DataFrame:
    """``customer_id, buckets``: customers with more than ``min_rows`` rows
    and how many buckets of about ``min_rows`` rows their rows need.

    Counting runs map-side first, so this shuffles one row per customer per
    task. At most ``rows / min_rows`` customers qualify, which bounds the
    result's size.
    """
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > F.lit(min_rows)).select(
        "customer_id", F.ceil(F.col("_n") / F.lit(min_rows)).cast("int").alias("buckets")
    )


def _split_hot_customers(rows: DataFrame, lookup: DataFrame, hot: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with ``lookup`` on ``customer_id``, spreading each hot
    customer's rows over its buckets: a row's bucket is a hash of the whole
    row, and the customer's lookup row is repeated once per bucket. The
    result equals the plain join."""
    hot = F.broadcast(hot)
    salted_rows = rows.join(hot, "customer_id", "left").withColumn(
        "_bucket",
        F.when(F.col("buckets").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("buckets")).cast("int")
        ),
    ).drop("buckets")
    repeated = lookup.join(hot, "customer_id", "left").select(
        *[F.col(c) for c in lookup.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)).alias("_bucket"),
    )
    return salted_rows.join(repeated, ["customer_id", "_bucket"], how).drop("_bucket")


def attach_state(
    rows: DataFrame,
    lookup: DataFrame,
    on_missing: str = "error",
    broadcast: bool | None = None,
    split_hot: bool = False,
    hot_rows: int = HOT_CUSTOMER_ROWS,
) -> DataFrame:
    """``rows`` plus their customer's ``state`` from a one-row-per-id lookup.

    ``on_missing="error"`` fails the job on a row whose ``customer_id`` is
    not in the lookup (a left join and a guard, so revenue is never lost
    silently); ``"drop"`` leaves such rows out (an inner join).

    ``broadcast`` None measures the lookup (``fits_broadcast``); True or
    False decides without measuring. A broadcast join never shuffles
    ``rows``. Otherwise it is a shuffle join; with ``split_hot`` the rows of
    customers holding more than ``hot_rows`` rows are spread over several
    join tasks (see ``hot_customers``), else adaptive execution's skew
    handling splits such partitions. Callers that can sum rows per customer
    first should do so instead: that bounds every customer's rows.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, not {on_missing!r}")
    if broadcast is None:
        broadcast = fits_broadcast(lookup)
    how = "inner" if on_missing == "drop" else "left"
    known = lookup.select("customer_id", "state", F.lit(True).alias("_known"))
    if broadcast:
        joined = rows.join(F.broadcast(known), "customer_id", how)
    elif split_hot:
        # Materialized once: it is measured, then broadcast to both sides.
        hot = hot_customers(rows.select("customer_id"), hot_rows).checkpoint(eager=True)
        if 0 < lookup_bytes(hot) <= HOT_SET_BYTES:
            joined = _split_hot_customers(rows, known, hot, how)
        else:
            joined = rows.join(known, "customer_id", how)
    else:
        joined = rows.join(known, "customer_id", how)
    if on_missing == "drop":
        return joined.drop("_known")
    checked = require(
        joined,
        F.col("_known").isNotNull(),
        F.concat(F.lit("sale of unknown customer "), F.coalesce("customer_id", F.lit("<null>"))),
    )
    return checked.drop("_known")


def sales_with_state(sales: DataFrame, lookup: DataFrame, on_missing: str = "error") -> DataFrame:
    """``epoch_s, customer_id, amount, state``: every sale once, with state.
    The lookup is broadcast when its measured size allows; otherwise hot
    customers are split over several join tasks."""
    attached = attach_state(sales.select("epoch_s", "customer_id", "amount"), lookup, on_missing, split_hot=True)
    return attached.select("epoch_s", "customer_id", "amount", "state")

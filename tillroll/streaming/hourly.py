"""Hourly sales per state from a stream, closing each hour 48 hours after
it ends.

A sale is on time when it was received at most ``close_after`` after the end
of its UTC hour; otherwise it is late and goes to a side table instead of
the totals. Lateness is decided per row from ``received_at``, so the result
does not depend on how rows are split into micro-batches or in what order
they arrive. Once an hour is closed no on-time sale can still change it.

On-time sales are summed per micro-batch and merged into a stored hourly
table under the batch's epoch id (exactly once, as in the rollup stream);
late sales go to a Parquet file sink, which is exactly once by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.calendar import CALENDAR_PARTS
from tillroll.operators.aggregate import state_hour_sales
from tillroll.operators.lookup import customer_state_lookup
from tillroll.sources.snapshots import MergedTable
from tillroll.streaming.epochs import epoch_batch, refuse_foreign_checkpoint

HOURLY_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("sales", LongType()),
    ]
)


def on_time(close_after_s: int) -> F.Column:
    """True when ``received_at`` is at most ``close_after_s`` seconds after
    the end of the sale's UTC hour (compared in microseconds, zone-free)."""
    hour_end = F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(3600)) + F.lit(3600)
    return F.unix_micros(F.col("received_at")) <= (hour_end + F.lit(close_after_s)) * F.lit(1_000_000)


def start_hourly_sales(
    sales_stream: DataFrame,
    customers: DataFrame,
    table_root: str,
    close_after_s: int = 48 * 3600,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the hourly table ``<table_root>/table`` and the late side table
    ``<table_root>/late``. Returns the totals query and the late query. A
    filled table whose checkpoint was replaced is refused."""
    spark = sales_stream.sparkSession
    table = hourly_store(spark, table_root)
    refuse_foreign_checkpoint(table, f"{table_root}/checkpoint/totals")
    lookup = customer_state_lookup(customers).checkpoint(eager=True)
    rows = sales_stream.select("epoch_s", "customer_id", "amount", "received_at")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_batch(epoch_id)
        if not table.contains(batch_id):
            table.commit(state_hour_sales(batch, lookup), batch_id)

    totals = (
        rows.where(on_time(close_after_s))
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{table_root}/checkpoint/totals")
    )
    late = (
        rows.where(~on_time(close_after_s))
        .writeStream.format("parquet")
        .option("path", f"{table_root}/late")
        .option("checkpointLocation", f"{table_root}/checkpoint/late")
    )
    if available_now:
        totals = totals.trigger(availableNow=True)
        late = late.trigger(availableNow=True)
    return totals.start(), late.start()


def hourly_store(spark, table_root: str) -> MergedTable:
    """The stored hourly totals of an hourly stream: totals add up per hour."""
    return MergedTable(spark, f"{table_root}/table", HOURLY_SCHEMA, ["state", *CALENDAR_PARTS], {"sales": "sum"})


def hourly_table(spark, table_root: str) -> DataFrame:
    """The current stored hourly totals."""
    return hourly_store(spark, table_root).read()

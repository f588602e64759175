"""The five-grain rollup kept current while sales arrive as a stream.

Each micro-batch is summed to the five grains and merged into a stored
rollup table (see ``MergedTable``: the batch's totals are written as a
delta and add up on read) under the batch's epoch id. Spark's checkpoint
replays an epoch that had not been committed when a run stopped, and the
table's commit log skips an epoch that was already merged, so every sale
counts exactly once across restarts. A late sale simply adds to the totals
of its old groups; nothing is dropped for lateness. Each micro-batch
writes only the groups it touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.lookup import customer_state_lookup
from tillroll.plans.jobs import merge_sales_batch, rollup_table as stored_rollup
from tillroll.streaming.epochs import epoch_batch, refuse_foreign_checkpoint


def start_rollup_stream(
    sales_stream: DataFrame,
    customers: DataFrame,
    table_root: str,
    tz: str | Column = "UTC",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``<table_root>/table`` equal to the rollup of every
    sale seen so far. ``customers`` is a static table, reduced to one state
    per id and checkpointed once. The stream checkpoint is
    ``<table_root>/checkpoint``; it belongs with the table, since the table's
    log records the stream's epoch ids, and a filled table with another
    checkpoint is refused."""
    spark = sales_stream.sparkSession
    table = stored_rollup(spark, f"{table_root}/table")
    refuse_foreign_checkpoint(table, f"{table_root}/checkpoint")
    lookup = customer_state_lookup(customers).checkpoint(eager=True)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_sales_batch(table, batch, lookup, epoch_batch(epoch_id), tz)

    writer = (
        sales_stream.select("epoch_s", "customer_id", "amount")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{table_root}/checkpoint")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rollup_table(spark, table_root: str) -> DataFrame:
    """The current stored rollup of a rollup stream."""
    return stored_rollup(spark, f"{table_root}/table").read()

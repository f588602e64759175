"""Continuous intake of landed raw sales lines.

Every landed line is classified once. Valid lines are appended to a typed
Parquet table, malformed ones with their reason to a quarantine table. Both
are Spark file sinks, which commit each micro-batch through their own
metadata log, so after a restart each line is written exactly once and
readers never see files of an uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.lines import classify_sale_lines


def start_sale_line_intake(
    lines_stream: DataFrame,
    sink_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two sinks for a stream of ``source_file, line_no, value``.
    Returns the typed-table query and the quarantine query."""
    classified = classify_sale_lines(lines_stream)
    valid = classified.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "epoch_s", "customer_id", "amount"
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason")

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    return sink(valid, sink_path, "typed"), sink(rejects, quarantine_path, "quarantine")

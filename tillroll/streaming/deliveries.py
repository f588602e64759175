"""First deliveries: landed sales lines without those that are sent again.

A file may be sent again under another name. Equal lines in one file are
separate sales, but equal lines in different files are the same sales, so a
line's text counts as often as in the file that holds it most often. Spark
keeps in its state store, per time slot of the sales, how often each file has
held each line, and passes a line on only when a file exceeds what has been
passed.

A line may land up to 90 days after its sale; later ones, and those of files
without a landing date in their path, go to a side table. Once the landing
dates have moved on so far that no more lines of a slot can come, its state is
dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.sources.lines import classify_sale_lines

DAY_S = 86_400
#: The end of the year 9999; slots of later sales keep their state.
LAST_SECOND = 253_402_300_799
LINE_SCHEMA = "value string, copy int, epoch_s bigint, customer_id string, amount int"
#: Per slot: each line's text with a file that held it, and how often.
STATE_SCHEMA = "value array<string>, source_file array<string>, copies array<int>"


def landing_date(source_file: str | Column) -> Column:
    """The first folder of a path that is a date (``YYYY-MM-DD``), or null."""
    path = F.col(source_file) if isinstance(source_file, str) else source_file
    folders = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    dated = F.filter(folders, lambda name: name.rlike(r"^\d{4}-\d{2}-\d{2}\z") & name.try_cast("date").isNotNull())
    return F.get(dated, 0).try_cast("date")


def pass_first(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, last_landing_s: int) -> Iterator[pd.DataFrame]:
    """Lines of one slot that no earlier file has held as often."""
    if state.hasTimedOut:
        state.remove()
        return
    held = Counter({(value, file): copies for value, file, copies in zip(*state.get)} if state.exists else {})
    passed: dict[str, int] = {}
    for (value, _), copies in held.items():
        passed[value] = max(passed.get(value, 0), copies)
    out = []
    for frame in frames:
        columns = (frame[name].tolist() for name in ("value", "source_file", "epoch_s", "customer_id", "amount"))
        for value, file, *sale in zip(*columns):
            held[value, file] += 1
            if held[value, file] > passed.get(value, 0):
                passed[value] = held[value, file]
                out.append((value, passed[value], *sale))
    state.update(([value for value, _ in held], [file for _, file in held], list(held.values())))
    # A timeout must lie ahead of the watermark.
    state.setTimeoutTimestamp(max(last_landing_s * 1000, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(out, columns=["value", "copy", "epoch_s", "customer_id", "amount"])


def start_first_deliveries(
    lines_stream: DataFrame,
    root: str,
    within_days: int = 90,
    disorder_days: int = 90,
    slot_s: int = DAY_S,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Pass each sale of a stream of landed lines (``source_file, value``) on
    once, to the Parquet table ``<root>/sales``, and write lines that land too
    late to ``<root>/late``. Returns the two queries, which go on from
    ``<root>/checkpoint`` after a stop.

    Files may be read out of the order of their landing dates by up to
    ``disorder_days``. ``slot_s`` is the length in seconds of the time slots
    of sales that share a state; choose it so that a slot holds some thousand
    sales.
    """
    valid = classify_sale_lines(lines_stream).where(F.col("reason").isNull())
    landed = valid.withColumn("landed", landing_date("source_file"))
    day = F.floor(F.col("epoch_s") / F.lit(DAY_S))
    in_time = F.coalesce(F.unix_date("landed") - day <= F.lit(within_days), F.lit(False))

    def last_landing(slot: int) -> int:
        """Seconds of the day after the last on which lines of a slot land."""
        return min(((slot + 1) * slot_s // DAY_S + within_days + 1) * DAY_S, LAST_SECOND)

    def pass_slot(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return pass_first(key, frames, state, last_landing(int(key[0])))

    first = (
        landed.where(in_time)
        .withColumn("landed_at", F.timestamp_seconds(F.unix_date("landed") * F.lit(DAY_S)))
        .withWatermark("landed_at", f"{disorder_days} days")
        .withColumn("slot", F.floor(F.col("epoch_s") / F.lit(slot_s)))
        .groupBy("slot")
        .applyInPandasWithState(pass_slot, LINE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
    late = landed.where(~in_time).select(*lines_stream.columns, "epoch_s", "customer_id", "amount")

    def sink(df: DataFrame, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", f"{root}/{name}")
        writer = writer.option("checkpointLocation", f"{root}/checkpoint/{name}").outputMode("append")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return sink(first, "sales"), sink(late, "late")

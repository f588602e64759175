"""Streaming jobs: results after all input, and restarts without loss or
double counting. Inputs are the odd tables split into several landed files."""

from __future__ import annotations

import collections
import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import lookup
from tillroll.plans import catalog, jobs
from tillroll.sources.lines import sale_line_rejects, valid_sale_lines
from tillroll.sources.tables import read_table
from tillroll.streaming.hourly import hourly_table, on_time, start_hourly_sales
from tillroll.streaming.intake import start_sale_line_intake
from tillroll.streaming.rollup import rollup_table, start_rollup_stream


def land(df, folder: str, pieces: int, order: str) -> list[str]:
    """Write ``df`` as ``pieces`` Parquet folders in ``order``; returns
    their paths, to be moved into a landing folder one by one."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece-{i:03d}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish(piece: str, landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(piece):
        if name.endswith(".parquet"):
            os.rename(os.path.join(piece, name), os.path.join(landing, f"{os.path.basename(piece)}-{name}"))


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return {t: read_table(spark, folder, t) for t in ("shoppers", "purchases", "purchase_feed")}


def test_rollup_stream_survives_restarts_and_replays(spark, odd, tmp_path):
    purchases = odd["purchases"].where(F.col("received_at") < F.lit("2016-07-01").cast("timestamp"))
    customers = odd["shoppers"].select("customer_id", "address")
    pieces = land(purchases, str(tmp_path / "pieces"), 4, "received_at")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "rollup")
    schema = purchases.schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start_rollup_stream(stream, customers, root).awaitTermination()

    publish(pieces[0], landing)
    run()
    # The first epoch is merged; take back the checkpoint's record of that, as
    # if the run had stopped in between: the replay must be skipped.
    table = jobs.rollup_table(spark, f"{root}/table")
    assert table.contains("epoch-000000000000")
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(root, "checkpoint", "commits", name))
    run()
    publish(pieces[1], landing)
    run()
    publish(pieces[2], landing)
    publish(pieces[3], landing)
    run()
    expected = jobs.rollup(customers, purchases.select("epoch_s", "customer_id", "amount"))
    assert sorted(rows(rollup_table(spark, root)), key=str) == sorted(rows(expected), key=str)
    assert len(table.log()) >= 4
    # A new checkpoint would number its epochs from 0 again.
    os.rename(f"{root}/checkpoint", f"{root}/old-checkpoint")
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run()


def test_sale_line_intake_writes_each_line_once(spark, odd, tmp_path):
    feed = odd["purchase_feed"]
    pieces = land(feed, str(tmp_path / "pieces"), 3, "source_file")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "intake")
    schema = feed.schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        typed, rejects = start_sale_line_intake(stream, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint")
        typed.awaitTermination()
        rejects.awaitTermination()

    publish(pieces[0], landing)
    run()
    run()
    publish(pieces[1], landing)
    publish(pieces[2], landing)
    run()
    typed = rows(spark.read.parquet(f"{root}/typed"))
    quarantine = rows(spark.read.parquet(f"{root}/quarantine"))
    assert collections.Counter(typed) == collections.Counter(rows(valid_sale_lines(feed)))
    assert collections.Counter(quarantine) == collections.Counter(rows(sale_line_rejects(feed)))
    assert len({r[:2] for r in typed}) == len(typed)


@pytest.mark.parametrize("files", [0, 1, 3])
def test_streamed_tables_may_be_files_or_folders(spark, tmp_path, files):
    """0 stands for a table that is a single file, not a folder."""
    # Made-up feed lines; the last one is malformed.
    file = "landed/2016-01-02/sales"
    lines = [(file, k, f"{1451642400 + k}#7#{k}") for k in range(9)] + [(file, 9, "1451642400#7#x")]
    feed = spark.createDataFrame(lines, "source_file string, line_no bigint, value string")
    table = tmp_path / "tables" / "purchase_feed.parquet"
    feed.repartition(max(files, 1)).write.parquet(str(table if files else tmp_path / "written"))
    if not files:
        table.parent.mkdir()
        next((tmp_path / "written").glob("part-*.parquet")).rename(table)
    folder = str(tmp_path / "tables")
    expected = [(file, k, 1451642400 + k, "7", k) for k in range(9)]
    assert sorted(rows(catalog.streaming_sale_line_intake(spark, folder))) == expected
    assert catalog.streaming_first_deliveries(spark, folder).count() == 9


def test_hourly_stream_routes_late_sales_aside(spark, tmp_path):
    customers = spark.createDataFrame([("1", "x CA"), ("2", "x NY")], "customer_id string, address string")
    # Made-up sales: hour 2016-01-01 10:00 UTC ends at 11:00, so the last
    # on-time receipt is 2016-01-03 11:00:00.
    hour = 1451642400
    data = [
        (hour + 60, "1", 5, "2016-01-01 10:30:00"),
        (hour + 120, "1", 7, "2016-01-03 11:00:00"),
        (hour + 180, "1", 11, "2016-01-03 11:00:01"),
        (hour + 240, "2", 13, "2016-02-15 00:00:00"),
        (hour + 3600, "2", 17, "2016-01-01 11:05:00"),
        (hour - 1, "2", 19, "2016-01-03 09:59:59"),
    ]
    df = spark.createDataFrame(data, "epoch_s bigint, customer_id string, amount int, received_at string").select(
        "epoch_s", "customer_id", "amount", F.to_timestamp(F.concat("received_at", F.lit("Z"))).alias("received_at")
    )
    landing, root = str(tmp_path / "landing"), str(tmp_path / "hourly")
    df.coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(df.schema).parquet(landing)
    totals, late = start_hourly_sales(stream, customers, root)
    totals.awaitTermination()
    late.awaitTermination()
    got = sorted(rows(hourly_table(spark, root)))
    assert got == [("CA", 2016, 1, 1, 10, 12), ("NY", 2016, 1, 1, 9, 19), ("NY", 2016, 1, 1, 11, 17)]
    assert sorted(r["amount"] for r in spark.read.parquet(f"{root}/late").collect()) == [11, 13]
    assert sorted(r["amount"] for r in df.where(~on_time(48 * 3600)).collect()) == [11, 13]


def test_hourly_stream_matches_brute_force_on_odd_rows(spark, odd, tmp_path):
    purchases = odd["purchases"].where(F.col("received_at") < F.lit("2016-04-01").cast("timestamp"))
    customers = odd["shoppers"].select("customer_id", "address")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "hourly")
    purchases.repartition(3).write.parquet(landing)
    stream = spark.readStream.schema(purchases.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    totals, late = start_hourly_sales(stream, customers, root)
    totals.awaitTermination()
    late.awaitTermination()
    states = {r["customer_id"]: r["state"] for r in lookup.customer_state_lookup(customers).collect()}
    expected = collections.Counter()
    late_count = 0
    for r in purchases.collect():
        end = r["epoch_s"] - r["epoch_s"] % 3600 + 3600
        if r["received_at"].timestamp() > end + 48 * 3600:
            late_count += 1
            continue
        t = datetime.datetime.fromtimestamp(r["epoch_s"], datetime.timezone.utc)
        expected[(states[r["customer_id"]], t.year, t.month, t.day, t.hour)] += r["amount"]
    assert {r[:5]: r[5] for r in rows(hourly_table(spark, root))} == dict(expected)
    assert spark.read.parquet(f"{root}/late").count() == late_count

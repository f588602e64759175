"""Stored tables updated by merges: exactly-once batches, order freedom,
resumable backfills."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import lookup
from tillroll.plans import jobs
from tillroll.sources import snapshots
from tillroll.sources.lines import customer_line_rejects, valid_customer_lines
from tillroll.sources.snapshots import MergedTable
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return read_table(spark, folder, "shoppers").select("customer_id", "address"), read_table(spark, folder, "purchases")


def test_merged_table_merges_a_batch_once(spark, tmp_path):
    table = jobs.lookup_table(spark, str(tmp_path / "t"))
    assert rows(table.read()) == []
    a = spark.createDataFrame([("1", "CA"), ("1", "AZ")], "customer_id string, state string")
    b = spark.createDataFrame([("2", "NY")], "customer_id string, state string")
    c = spark.createDataFrame([("1", "NV"), ("2", "CA")], "customer_id string, state string")
    assert table.commit(a, "file/a.txt")
    assert not table.commit(b, "file/a.txt")
    assert rows(table.read()) == [("1", "CA")]
    assert table.commit(b, "file/b.txt")
    assert table.commit(c, "file/c.txt")
    assert sorted(rows(table.read())) == [("1", "NV"), ("2", "NY")]
    assert [(seq, kind) for seq, kind, _, _ in table.log()] == [(1, "d"), (2, "d"), (3, "d")]
    assert table.contains("file/a.txt") and not table.contains("file/d.txt")


def test_merged_table_compacts_without_changing_its_content(spark, tmp_path):
    schema = "k string, n bigint"
    table = MergedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema, ["k"], {"n": "sum"}, compact_every=3)
    expected = {}
    for i in range(7):
        batch = [(str(j % 4), i * 10 + j) for j in range(i + 1)]
        for k, n in batch:
            expected[k] = expected.get(k, 0) + n
        assert table.commit(spark.createDataFrame(batch, schema), f"batch-{i}")
        assert dict(rows(table.read())) == expected
    kinds = [kind for _, kind, _, _ in table.log()]
    assert kinds.count("b") == 2 and kinds.count("d") == 7
    assert not table.commit(spark.createDataFrame([("0", 1)], schema), "batch-0")
    assert dict(rows(table.read())) == expected


class Interrupted(MergedTable):
    """Lets another writer act after its ``at``-th look at the log."""

    def log(self):
        entries = super().log()
        self.at -= 1
        if self.at == 0:
            self.other()
        return entries


@pytest.mark.parametrize("at", [1, 2])
@pytest.mark.parametrize("same_batch", [True, False])
def test_two_writers_merge_each_batch_once(spark, tmp_path, at, same_batch):
    schema = spark.createDataFrame([], "k string, n bigint").schema
    batch = spark.createDataFrame([("a", 5)], schema)
    first = MergedTable(spark, str(tmp_path / "t"), schema, ["k"], {"n": "sum"})
    second = Interrupted(spark, str(tmp_path / "t"), schema, ["k"], {"n": "sum"})
    second.at, second.other = at, lambda: first.commit(batch, "one")
    assert second.commit(batch, "one" if same_batch else "two") is not same_batch
    assert rows(first.read()) == [("a", 5 if same_batch else 10)]


def test_backfill_equals_rollup_and_resumes(spark, odd, tmp_path):
    customers, purchases = odd
    purchases = purchases.where(F.col("received_at") < F.lit("2016-02-01").cast("timestamp"))
    root = str(tmp_path / "rollup")
    # Two earlier runs saw the sales up to some instant within a day; the
    # last run must merge the rest, and a further one nothing.
    for seen in ("2016-01-10 12:00:00", "2016-01-10 18:00:00"):
        early = purchases.where(F.col("received_at") < F.lit(seen).cast("timestamp"))
        jobs.backfill_rollup(spark, customers, early, root, period="month")
    table = jobs.backfill_rollup(spark, customers, purchases, root, period="month")
    expected = sorted(rows(jobs.rollup(customers, purchases.select("epoch_s", "customer_id", "amount"))), key=str)
    assert sorted(rows(table.read()), key=str) == expected
    merged = len(table.log())
    jobs.backfill_rollup(spark, customers, purchases, root, period="month")
    assert len(table.log()) == merged


def test_sales_that_land_later_with_the_last_merged_instant_are_added(spark, tmp_path):
    customers = spark.createDataFrame([("1", "x CA"), ("2", "x NY")], "customer_id string, address string")
    landed = [(0, "1", 5, "2016-01-02 00:00:00"), (0, "1", 1, "2016-01-01 00:00:00")]
    later = [(0, "1", 7, "2016-01-02 00:00:00"), (0, "2", 0, "2016-01-02 00:00:00")]
    last = [(0, "2", 4, "2016-01-02 00:00:00"), (0, "2", 9, "2016-01-02 00:00:01")]
    root, seen = str(tmp_path / "rollup"), []
    for more in (landed, later, last, []):
        seen += more
        sales = spark.createDataFrame(seen, "epoch_s bigint, customer_id string, amount int, received_at string")
        sales = sales.withColumn("received_at", F.col("received_at").cast("timestamp"))
        table = jobs.backfill_rollup(spark, customers, sales, root)
        expected = jobs.rollup(customers, sales.drop("received_at"))
        assert sorted(rows(table.read()), key=str) == sorted(rows(expected), key=str)


@pytest.mark.parametrize("step", ["_write", "_append", "create", "rename"])
def test_a_writer_that_dies_at_any_step_blocks_nobody(spark, tmp_path, monkeypatch, step):
    schema = spark.createDataFrame([], "k string, n bigint").schema
    batch = spark.createDataFrame([("a", 5)], schema)

    def table():
        return MergedTable(spark, str(tmp_path / "t"), schema, ["k"], {"n": "sum"})

    def die(*_):
        raise KeyboardInterrupt

    assert table().commit(batch, "zero")
    with monkeypatch.context() as patched:
        if step in ("_write", "_append"):
            patched.setattr(MergedTable, step, die)
        else:
            # Stops before or after the log entry is written under its draft name.
            patched.setattr(snapshots, "create_complete", die)
            if step == "rename":
                (tmp_path / "t" / "commits" / ".0000000002.draft").write_text("{")
        with pytest.raises(KeyboardInterrupt):
            table().commit(batch, "one")
    assert rows(table().read()) == [("a", 5)]
    assert table().commit(batch, "one") and table().commit(batch, "two")
    assert rows(table().read()) == [("a", 15)]


# Made-up customer files for the test; some lines are deliberately malformed.
FILES = {
    "landing/a.txt": ["1#Ann#1 Elm St CA", "2#Bo#2 Elm St ny", "3#Cy", "4#Di#X"],
    "landing/b.txt": ["1#Ann#1 Elm St NY#x", "2#Bo#2 Elm St NV", "5#Ed #2#9 Oak Rd TX", ""],
    "landing/c.txt": ["1#Ann#1 Elm St AZ", "6#Fa#6 Elm St WA", "6#Fa#6 Elm St WA"],
}


def feed(spark):
    data = [(f, i + 1, v) for f, lines in FILES.items() for i, v in enumerate(lines)]
    return spark.createDataFrame(data, "source_file string, line_no bigint, value string")


@pytest.mark.parametrize("order", [["landing/a.txt", "landing/b.txt", "landing/c.txt"], ["landing/c.txt", "landing/b.txt", "landing/a.txt"]])
def test_customer_lookup_upsert_in_any_order(spark, tmp_path, order):
    lines = feed(spark)
    root = str(tmp_path / "lookup")
    table = jobs.lookup_table(spark, root)
    for name in order:
        jobs.merge_customer_file(table, lines.where(F.col("source_file") == name), name, f"{root}/rejects")
        jobs.merge_customer_file(table, lines.where(F.col("source_file") == name), name, f"{root}/rejects")
    expected = lookup.customer_state_lookup(valid_customer_lines(lines))
    assert sorted(rows(table.read())) == sorted(rows(expected))
    assert dict(rows(table.read()))["1"] == "NY"
    quarantined = spark.read.parquet(f"{root}/rejects/*")
    assert sorted(rows(quarantined)) == sorted(rows(customer_line_rejects(lines)))


def test_upsert_customer_files_merges_every_file(spark, tmp_path):
    lines = feed(spark)
    table = jobs.upsert_customer_files(spark, lines, str(tmp_path / "lookup"))
    assert len(table.log()) == len(FILES)
    assert sorted(rows(table.read())) == sorted(rows(lookup.customer_state_lookup(valid_customer_lines(lines))))

"""Physical plan shape: one scan of the sales, pruned columns, no Python
evaluation, the intended join and aggregation strategy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import aggregate, lookup
from tillroll.plans import catalog, jobs
from tillroll.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    customers = read_table(spark, folder, "shoppers").select("customer_id", "address")
    sales = read_table(spark, folder, "purchases").select("epoch_s", "customer_id", "amount")
    return folder, customers, sales


def test_broadcast_rollup_scans_sales_once_and_never_shuffles_them(tables):
    _, customers, sales = tables
    lk = lookup.customer_state_lookup(customers)
    text = plan(aggregate.sales_rollup(aggregate.state_hour_sales(sales, lk, strategy="broadcast")))
    assert text.count("purchases.parquet") == 1
    assert "BroadcastHashJoin" in text
    assert text.count("Expand") == 1
    assert "ReadSchema: struct<epoch_s:bigint,customer_id:string,amount:int>" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_shuffle_rollup_pre_aggregates_sales_before_the_join(tables):
    _, customers, sales = tables
    lk = lookup.customer_state_lookup(customers)
    text = plan(aggregate.sales_rollup(aggregate.state_hour_sales(sales, lk, strategy="shuffle")))
    assert "partial_sum(amount" in text
    scan_branch = text[text.index("partial_sum(amount") :]
    assert "purchases.parquet" in scan_branch
    assert text.count("purchases.parquet") == 1


def test_auto_strategy_broadcasts_a_small_lookup_only(spark, tables):
    _, customers, sales = tables
    lk = lookup.customer_state_lookup(customers)
    assert "BroadcastHashJoin" in plan(aggregate.state_hour_sales(sales, lk))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(aggregate.state_hour_sales(sales, lk))
        assert "BroadcastHashJoin" not in text and "partial_sum(amount" in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_union_of_grains_reuses_one_state_hour_exchange(spark, tables):
    folder, _, _ = tables
    df = catalog.union_of_grains(spark, folder)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert text.count("ReusedExchange") >= 4


def test_feed_parsing_stays_in_the_jvm(spark, tables):
    folder, _, _ = tables
    for name in ("valid_sale_lines", "sale_line_rejects", "feed_quality_summary", "feed_sales_rollup"):
        text = plan(getattr(catalog, name)(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), name


def test_receipt_batches_prune_the_scan(spark, tables):
    folder, _, _ = tables
    purchases = read_table(spark, folder, "purchases")
    _, start, end = jobs.receipt_periods(purchases, "month")[0]
    batch = purchases.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    text = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in text

"""Laws the rollup must obey, whatever the data and the session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import aggregate, lookup
from tillroll.plans import catalog, jobs
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    customers = read_table(spark, folder, "shoppers").select("customer_id", "address")
    sales = read_table(spark, folder, "purchases").select("epoch_s", "customer_id", "amount")
    return customers, sales


@pytest.fixture(scope="module")
def rollup_rows(inputs):
    customers, sales = inputs
    return rows(jobs.rollup(customers, sales))


PARENT = {"day": "hour", "month": "day", "year": "month", "state": "year"}
KEYS = {"hour": 5, "day": 4, "month": 3, "year": 2, "state": 1}


def test_each_parent_is_the_sum_of_its_children(rollup_rows):
    by_grain = {}
    for r in rollup_rows:
        by_grain.setdefault(r[0], {})[r[1 : 1 + KEYS[r[0]]]] = r[6]
    for parent, child in PARENT.items():
        sums = {}
        for key, total in by_grain[child].items():
            sums[key[:-1]] = sums.get(key[:-1], 0) + total
        assert sums == by_grain[parent]


def test_every_grain_carries_the_same_revenue(spark, data_root, inputs, rollup_rows):
    totals = {}
    for r in rollup_rows:
        totals[r[0]] = totals.get(r[0], 0) + r[6]
    _, sales = inputs
    assert len(set(totals.values())) == 1
    assert totals["state"] == sales.agg(F.sum("amount")).first()[0]
    gt = rows(catalog.grain_totals(spark, os.path.join(data_root, "odd")))
    assert {g: t for g, _, t in gt} == totals


def test_union_of_grains_equals_rollup(inputs, rollup_rows):
    customers, sales = inputs
    state_hours = aggregate.state_hour_sales(sales, lookup.customer_state_lookup(customers))
    assert sorted(rows(aggregate.union_of_grains(state_hours)), key=str) == sorted(rollup_rows, key=str)


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_join_strategy_does_not_change_the_result(inputs, rollup_rows, strategy):
    customers, sales = inputs
    lk = lookup.customer_state_lookup(customers)
    out = aggregate.sales_rollup(aggregate.state_hour_sales(sales, lk, strategy=strategy))
    assert sorted(rows(out), key=str) == sorted(rollup_rows, key=str)


def test_partitioning_and_session_zone_do_not_change_the_result(spark, inputs, rollup_rows):
    customers, sales = inputs
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        out = jobs.rollup(customers.repartition(3), sales.repartition(7, "amount"))
        assert sorted(rows(out), key=str) == sorted(rollup_rows, key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rollup_has_no_duplicate_keys(rollup_rows):
    keys = [r[:6] for r in rollup_rows]
    assert len(keys) == len(set(keys))


def test_approx_active_customers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    est = {r[:3]: r[3] for r in rows(catalog.approx_active_customers_by_state_month(spark, folder))}
    sales = catalog.sale_calendar_parts(spark, folder)
    states = catalog.customer_state_lookup(spark, folder)
    exact = {
        r[:3]: r[3]
        for r in rows(
            sales.join(states, "customer_id")
            .groupBy("state", "year", "month")
            .agg(F.countDistinct("customer_id"))
        )
    }
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n
        assert est[key] >= 1.0


def test_approx_active_customers_in_dense_groups(spark):
    # Made-up sales: 300,000 distinct customers in one state and month, and
    # a few in another, each buying twice.
    ids = spark.range(300_000).select(F.col("id").cast("string").alias("customer_id"))
    sales = ids.select(F.lit(1454284800).cast("bigint").alias("epoch_s"), "customer_id", F.lit(1).alias("amount"))
    sales = sales.unionByName(sales)
    customers = ids.select("customer_id", F.when(F.col("customer_id") < "100", "x NY").otherwise("x CA").alias("address"))
    est = {r[0]: r[3] for r in rows(aggregate.approx_active_customers(sales, lookup.customer_state_lookup(customers)))}
    exact = {r[0]: r[1] for r in rows(customers.groupBy(F.substring("address", 3, 2)).count())}
    assert est.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n

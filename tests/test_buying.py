"""Refund matching, buying spells, running totals and stored buyers on small
made-up sales, against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import aggregate, buying
from tillroll.plans import jobs

DAY = 86_400


def refunds_by_search(sales: list[tuple[int, str, int]], within: int) -> Counter:
    """Serve refunds in order of time, searching all free sales each time."""
    free = sorted((at, who, amount) for at, who, amount in sales if amount > 0)
    out = Counter()
    for at, who, amount in sorted(s for s in sales if s[2] < 0):
        fits = [s for s in free if s[1:] == (who, -amount) and 1 <= at - s[0] <= within]
        if fits:
            free.remove(fits[0])
        out[who, amount, at, fits[0][0] if fits else None] += 1
    return out


def test_refunds_take_the_oldest_free_sale(spark):
    rng = random.Random(5)
    sales = [(rng.randrange(60), rng.choice("ab"), rng.choice([-2, -1, 0, 1, 1, 2])) for _ in range(600)]
    # The smallest 32-bit amount has no opposite.
    sales += [(50, "c", -(1 << 31)), (0, "d", 5), (20, "d", -5), (0, "e", 5), (21, "e", -5), (3, "f", 5), (3, "f", -5)]
    frame = spark.createDataFrame(sales, "epoch_s bigint, customer_id string, amount int")
    assert Counter(rows(buying.refund_matches(frame, within_s=20))) == refunds_by_search(sales, 20)


def test_buying_spells_end_after_the_gap(spark):
    rng = random.Random(6)
    sales = [(rng.randrange(-9_000, 9_000), rng.choice("abc"), rng.randrange(-9, 9)) for _ in range(200)]
    sales += [(0, "d", 1), (99, "d", 2), (199, "d", 3)]
    expected = Counter()
    for who in "abcd":
        spell = []
        for sale in sorted(s for s in sales if s[1] == who) + [(1 << 40, who, 0)]:
            if spell and sale[0] - spell[-1][0] >= 100:
                expected[who, spell[0][0], spell[-1][0], len(spell), sum(s[2] for s in spell)] += 1
                spell = []
            spell.append(sale)
    frame = spark.createDataFrame(sales, "epoch_s bigint, customer_id string, amount int")
    assert Counter(rows(buying.buying_spells(frame, gap_s=100))) == expected


def test_running_sales_tell_a_missing_month_from_a_zero_total(spark):
    monthly = [("CA", 2016, 1, 5), ("CA", 2016, 3, 0), ("CA", 2017, 1, -2), ("CA", 2017, 2, 4), ("CA", 2017, 3, 1), ("ca", 2017, 1, 9)]
    table = buying.running_state_sales(spark.createDataFrame(monthly, "state string, year int, month int, sales bigint"))
    assert sorted(rows(table)) == [
        ("CA", 2016, 1, 5, 5, None),
        ("CA", 2016, 3, 0, 5, None),
        ("CA", 2017, 1, -2, 3, 5),
        ("CA", 2017, 2, 4, 7, None),
        ("CA", 2017, 3, 1, 8, 0),
        ("ca", 2017, 1, 9, 9, None),
    ]


def test_top_customers_are_cut_before_the_exchange(spark):
    sales = spark.createDataFrame([(0, who, amount) for who, amount in [("a", 3), ("b", 3), ("c", 3), ("d", 9), ("e", -1)]], "epoch_s bigint, customer_id string, amount int")
    lookup = spark.createDataFrame([(who, "CA") for who in "abcde"], "customer_id string, state string")
    top = buying.top_customers(sales, lookup, most=3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    final, exchange, partial = (plan.index(step) for step in (", Final", "Exchange hashpartitioning(state", ", Partial"))
    assert plan.count("WindowGroupLimit") == 2 and final < exchange < partial
    assert sorted(rows(top)) == [("CA", 1970, 1, "d", 9), ("CA", 1970, 2, "a", 3), ("CA", 1970, 3, "b", 3)]


def test_stored_buyers_in_any_order_of_batches(spark, tmp_path):
    # 3,000 customers, a third of whom buy every month for 14 months.
    sales = spark.range(3000 * 14).select(
        (F.lit(1_451_700_000) + F.floor(F.col("id") / 3000) * 31 * DAY).cast("bigint").alias("epoch_s"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 3000).otherwise(F.col("id")).cast("string").alias("customer_id"),
    )
    lookup = sales.select("customer_id", F.lit("CA").alias("state")).distinct()
    halves = [sales.where(F.hash("customer_id", "epoch_s") % 2 == 0), sales.where(F.hash("customer_id", "epoch_s") % 2 != 0)]
    exact = [1000 + 2000 * min(month + 1, 12) for month in range(14)]
    for order in (halves, halves[::-1]):
        table = jobs.buyers_table(spark, str(tmp_path / str(order is halves)))
        for number, batch in enumerate(order):
            monthly = aggregate.monthly_buyers(batch, lookup)
            assert table.commit(monthly, str(number)) and not table.commit(monthly, str(number))
        found = aggregate.buyers_of_last_months(table.read()).orderBy("year", "month").collect()
        assert len(found) == 14
        assert all(abs(row["buyers"] - most) <= 0.05 * most for row, most in zip(found, exact))

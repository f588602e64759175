"""Edge semantics of the typed and text jobs, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import aggregate, lookup
from tillroll.plans import jobs
from tillroll.sources.lines import parse_customer_lines, parse_sale_lines

CUSTOMERS = [("123", "1 Main St CA"), ("456", "2 Main St AK"), ("789", "3 Main St AL")]


def typed(spark, customers, sales):
    c = spark.createDataFrame(customers, "customer_id string, address string")
    s = spark.createDataFrame(sales, "epoch_s bigint, customer_id string, amount int")
    return c, s


def by_grain(df):
    return {r["grain"]: r for r in df.collect()}


def test_totals_beyond_32_bits_are_exact_or_wrapped(spark):
    c, s = typed(spark, CUSTOMERS, [(0, "123", 2147483647), (0, "123", 1)])
    exact = jobs.rollup(c, s)
    assert {r["sales"] for r in exact.collect()} == {2147483648}
    wrapped = jobs.rollup(c, s, wrap_int32=True)
    assert {r["sales"] for r in wrapped.collect()} == {-2147483648}
    over = aggregate.overflow_rows(exact)
    assert rows(over.select("wrapped").distinct()) == [(-2147483648,)]


def test_unknown_customer_fails_or_is_dropped(spark):
    c, s = typed(spark, CUSTOMERS, [(0, "123", 5), (0, "999", 7)])
    with pytest.raises(Exception, match="unknown customer 999"):
        jobs.rollup(c, s).collect()
    dropped = jobs.rollup(c, s, on_missing="drop")
    assert {r["sales"] for r in dropped.collect()} == {5}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_unknown_customer_fails_with_either_join(spark, strategy):
    c, s = typed(spark, CUSTOMERS, [(0, "123", 5), (0, "007", 7)])
    lk = lookup.customer_state_lookup(c)
    with pytest.raises(Exception, match="unknown customer 007"):
        aggregate.state_hour_sales(s, lk, strategy=strategy).collect()


def test_repeated_customer_counts_once_under_greatest_state(spark):
    c, s = typed(spark, [("1", "x CA"), ("1", "x NY"), ("1", "x NY"), ("2", "x ca"), ("2", "x NY")], [(0, "1", 5), (0, "2", 3)])
    got = {(r["state"], r["sales"]) for r in jobs.rollup(c, s).where("grain = 'state'").collect()}
    assert got == {("NY", 5), ("ca", 3)}


def test_ids_compare_as_text(spark):
    c, s = typed(spark, [("7", "x CA")], [(0, "007", 5)])
    with pytest.raises(Exception, match="unknown customer 007"):
        jobs.rollup(c, s).collect()


def test_states_are_not_normalised(spark):
    c, s = typed(spark, [("9", "Town CA "), ("8", "x 07")], [(0, "9", 5), (0, "8", 1)])
    states = {r["state"] for r in jobs.rollup(c, s).collect()}
    assert states == {"A ", "07"}


def test_zero_totals_are_kept_and_no_grand_total(spark):
    c, s = typed(spark, CUSTOMERS, [(0, "123", 5), (0, "123", -5)])
    out = jobs.rollup(c, s).collect()
    assert len(out) == 5 and {r["sales"] for r in out} == {0}
    assert all(r["state"] is not None for r in out)


def test_customer_without_sales_has_no_row(spark):
    c, s = typed(spark, CUSTOMERS + [("101112", "4 Main St OR")], [(0, "123", 5)])
    assert {r["state"] for r in jobs.rollup(c, s).collect()} == {"CA"}


def test_short_address_fails_the_lookup(spark):
    c, s = typed(spark, CUSTOMERS + [("5", "X")], [(0, "123", 5)])
    with pytest.raises(Exception, match="address too short"):
        jobs.rollup(c, s).collect()


def test_text_order_puts_month_10_before_2(spark, out_dir):
    customers = spark.createDataFrame([("123#a#x CA",)], "value string")
    # 2016-02-01 and 2016-10-01, both at midnight UTC.
    sales = spark.createDataFrame([("1454284800#123#1",), ("1475280000#123#2",)], "value string")
    out = jobs.report_from_lines(customers, sales, f"{out_dir}/r")
    lines = [r["line"] for r in out.orderBy("line_no").collect()]
    assert lines.index("CA#2016#10###2") < lines.index("CA#2016#2###1")


# Made-up raw lines for the test; the bad ones are deliberately malformed.
@pytest.mark.parametrize("bad", ["9#a", "9#a#X", ""])
def test_bad_customer_line_fails_even_without_sales(spark, bad):
    customers = spark.createDataFrame([("123#a#x CA",), (bad,)], "value string")
    sales = spark.createDataFrame([("0#123#5",)], "value string")
    with pytest.raises(Exception, match="malformed customer line"):
        jobs.rollup(parse_customer_lines(customers), parse_sale_lines(sales)).collect()


@pytest.mark.parametrize("bad", ["0#123", "0#123#", "0#123#5#6", "0#123# 5", "0#123#1.5", "0#123#2147483648", "x#123#5", ""])
def test_bad_sale_line_fails(spark, bad):
    customers = spark.createDataFrame([("123#a#x CA",)], "value string")
    sales = spark.createDataFrame([("0#123#5",), (bad,)], "value string")
    with pytest.raises(Exception, match="malformed sales line"):
        jobs.rollup(parse_customer_lines(customers), parse_sale_lines(sales)).collect()


def test_signed_and_padded_amounts_are_read(spark):
    customers = spark.createDataFrame([("123#a#x CA",)], "value string")
    sales = spark.createDataFrame([("0#123#+5",), ("0#123#007",), ("0#123#-5",)], "value string")
    assert sorted(r["amount"] for r in parse_sale_lines(sales).collect()) == [-5, 5, 7]
    assert {r["sales"] for r in jobs.rollup(parse_customer_lines(customers), parse_sale_lines(sales)).collect()} == {7}


def test_local_time_merges_the_repeated_hour(spark):
    c, s = typed(spark, CUSTOMERS, [(1478421000, "123", 1), (1478424600, "123", 2)])
    hours = jobs.rollup(c, s, tz="America/Los_Angeles").where("grain = 'hour'").collect()
    assert [(r["year"], r["month"], r["day"], r["hour"], r["sales"]) for r in hours] == [(2016, 11, 6, 1, 3)]


def test_executor_zone_rollup_matches_named_zone_of_this_jvm(spark):
    zone = spark.range(1).select(F.java_method(F.lit("java.time.ZoneId"), F.lit("systemDefault"))).first()[0]
    c, s = typed(spark, CUSTOMERS, [(1478421000, "123", 1), (1483228800, "456", 2), (-1, "789", 3)])
    from tillroll.functions.calendar import executor_zone

    assert sorted(rows(jobs.rollup(c, s, tz=executor_zone())), key=str) == sorted(rows(jobs.rollup(c, s, tz=zone)), key=str)


@pytest.mark.parametrize("on_missing", ["error", "drop"])
def test_split_hot_customers_equals_plain_join(spark, on_missing):
    from tillroll.operators.enrich import attach_state, hot_customers

    # Made-up sales: customer 1 holds most rows, including exact repeats.
    data = [(i, "1", i % 7) for i in range(400)] + [(5, "1", 5)] * 30 + [(i, str(i % 9 + 2), 1) for i in range(90)]
    sales = spark.createDataFrame(data, "epoch_s bigint, customer_id string, amount int")
    c = spark.createDataFrame([(str(i), f"x S{i}") for i in range(1, 11)], "customer_id string, address string")
    lk = lookup.customer_state_lookup(c)
    assert rows(hot_customers(sales, 100)) == [("1", 5)]
    plain = attach_state(sales, lk, on_missing, broadcast=False)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = attach_state(sales, lk, on_missing, split_hot=True, hot_rows=100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "_bucket" in split._jdf.queryExecution().toString()
    assert sorted(rows(split)) == sorted(rows(plain))
    assert len(rows(split)) == len(data)


def test_split_hot_customers_still_fails_on_unknown(spark):
    from tillroll.operators.enrich import attach_state

    sales = spark.createDataFrame([(i, "9", 1) for i in range(50)] + [(0, "1", 1)], "epoch_s bigint, customer_id string, amount int")
    lk = spark.createDataFrame([("1", "CA")], "customer_id string, state string")
    with pytest.raises(Exception, match="unknown customer 9"):
        attach_state(sales, lk, broadcast=False, split_hot=True, hot_rows=10).collect()

"""Column functions: calendar parts, states, line validity, rendering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.functions import (
    calendar_columns,
    customer_line_columns,
    customer_line_reason,
    hour_number,
    hour_parts,
    sale_line_columns,
    sale_line_reason,
    state_of,
    wrap_int32,
)

LA = "America/Los_Angeles"


def parts(spark, epochs, tz="UTC"):
    df = spark.createDataFrame([(e,) for e in epochs], "epoch_s bigint")
    return rows(df.select(*calendar_columns("epoch_s", tz)))


def test_utc_parts(spark):
    assert parts(spark, [1483228800, -1, 4102444800]) == [(2017, 1, 1, 0), (1969, 12, 31, 23), (2100, 1, 1, 0)]


def test_local_parts_and_daylight_saving(spark):
    # New year in UTC is the previous afternoon in Los Angeles.
    assert parts(spark, [1483228800], LA) == [(2016, 12, 31, 16)]
    # Both instants of the repeated autumn hour are hour 1.
    assert parts(spark, [1478421000, 1478424600], LA) == [(2016, 11, 6, 1), (2016, 11, 6, 1)]
    # The skipped spring hour never appears.
    assert parts(spark, [1457863199, 1457863200], LA) == [(2016, 3, 13, 1), (2016, 3, 13, 3)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_session_zone_has_no_effect(spark, zone):
    epochs = [0, 1478421000, 1478424600, 1457863200, -86399]
    before = parts(spark, epochs, LA)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert parts(spark, epochs, LA) == before
        assert parts(spark, epochs) == parts(spark, epochs, "UTC")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("tz", ["UTC", LA, "Asia/Kolkata"])
def test_hour_number_round_trips_to_parts(spark, tz):
    epochs = list(range(-7200, 7200, 1799)) + [1478421000, 1478424600, 1457863199, 1457863200, 1577833756]
    df = spark.createDataFrame([(e,) for e in epochs], "epoch_s bigint")
    via_number = df.select(hour_number("epoch_s", tz).alias("h")).select(*hour_parts("h"))
    assert rows(via_number) == rows(df.select(*calendar_columns("epoch_s", tz)))


def test_state_is_last_two_code_points(spark):
    df = spark.createDataFrame([("Town CA ",), ("x ca",), ("12345",), ("A",), ("Zürich ÜÖ",), ("a😀b",)], "a string")
    assert [r[0] for r in rows(df.select(state_of("a")))] == ["A ", "ca", "45", "A", "ÜÖ", "😀b"]


# Made-up sales lines for the test; many are deliberately malformed.
SALE_CASES = [
    ("0#123#5", None, (0, "123", 5)),
    ("0#123#+5", None, (0, "123", 5)),
    ("0#123#007", None, (0, "123", 7)),
    ("0#123#-5", None, (0, "123", -5)),
    ("-1#007#2147483647", None, (-1, "007", 2147483647)),
    ("0##5", None, (0, "", 5)),
    ("0#123", "fields", None),
    ("", "fields", None),
    ("   ", "fields", None),
    ("0#123#", "amount", None),
    ("0#123#5#6", "amount", None),
    ("0#123# 5", "amount", None),
    ("0#123#1.5", "amount", None),
    ("0#123#2147483648", "amount", None),
    ("0#123#5\r", "amount", None),
    ("0#123#٥", "amount", None),
    ("x#123#5", "epoch", None),
    ("9223372036854775808#1#1", "epoch", None),
    (" 0#123#5", "epoch", None),
]


@pytest.mark.parametrize("line,reason,fields", SALE_CASES)
def test_sale_line(spark, line, reason, fields):
    df = spark.createDataFrame([(line,)], "value string")
    got = rows(df.select(sale_line_reason("value"), *sale_line_columns("value")))[0]
    assert got[0] == reason
    if fields is not None:
        assert got[1:] == fields


# Made-up customer lines for the test; some are deliberately malformed.
CUSTOMER_CASES = [
    ("9#a#CA", None, ("9", "CA")),
    ("9#a#x CA#z#z", None, ("9", "CA")),
    ("9#a#Town CA #z", None, ("9", "A ")),
    ("#a#x NY", None, ("", "NY")),
    ("7#a #2#12 Elm St NY", "address", None),
    ("7#a #2#12 Elm St, Big Town NY#r", "address", None),
    ("7#Ann #2a#12 Elm St NY", None, ("7", "2a")),
    ("9#a#X", "address", None),
    ("9#a", "fields", None),
    ("", "fields", None),
    ("  ", "fields", None),
    ("9#a#x NY\r", None, ("9", "Y\r")),
]


@pytest.mark.parametrize("line,reason,fields", CUSTOMER_CASES)
def test_customer_line(spark, line, reason, fields):
    df = spark.createDataFrame([(line,)], "value string")
    got = rows(df.select(customer_line_reason("value"), *customer_line_columns("value")))[0]
    assert got[0] == reason
    if fields is not None:
        assert (got[1], got[3]) == fields


def test_wrap_int32(spark):
    values = [2147483648, -2147483649, 0, 2147483647, -2147483648, 4294967296 * 3 + 5, -(4294967296 * 5) - 1]
    df = spark.createDataFrame([(v,) for v in values], "t bigint")
    got = [r[0] for r in rows(df.select(wrap_int32("t")))]
    expect = [((v + 2**31) % 2**32) - 2**31 for v in values]
    assert got == expect


def test_wrap_int32_equals_stepwise_wrapping(spark):
    amounts = [2147483647, 1, 2147483647, 2147483647, -5, -2147483648, -2147483648]
    acc = 0
    for a in amounts:
        acc = ((acc + a + 2**31) % 2**32) - 2**31
    df = spark.createDataFrame([(a,) for a in amounts], "amount int")
    assert rows(df.agg(wrap_int32(F.sum("amount"))))[0][0] == acc

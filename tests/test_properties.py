"""Property tests: random lines and sales against plain-Python statements
of the same rules. Each example is one Spark job over many generated rows."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import rows
from tillroll.functions import customer_line_columns, customer_line_reason, sale_line_columns, sale_line_reason
from tillroll.plans import jobs

INTEGER = re.compile(r"[+-]?[0-9]+")

# Made-up line text: pieces chosen to hit every rule, including blanks,
# carriage returns, decimal points, non-ASCII digits and huge numbers.
PIECES = st.sampled_from(
    ["#", "0", "7", "12", "+", "-", " ", "\r", ".", "a", "Z", "é", "٥", "9223372036854775808", "2147483648", "CA", "x "]
)
LINES = st.lists(PIECES, max_size=8).map("".join)


def sale_rule(line: str):
    parts = line.split("#", 2)
    if len(parts) < 3:
        return "fields", None
    if not INTEGER.fullmatch(parts[0]) or not -(2**63) <= int(parts[0]) < 2**63:
        return "epoch", None
    if not INTEGER.fullmatch(parts[2]) or not -(2**31) <= int(parts[2]) < 2**31:
        return "amount", None
    return None, (int(parts[0]), parts[1], int(parts[2]))


def customer_rule(line: str):
    parts = line.split("#", 3)
    if len(parts) < 3:
        return "fields", None
    if len(parts[2]) < 2:
        return "address", None
    return None, (parts[0], parts[2], parts[2][-2:])


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINES, min_size=1, max_size=60))
def test_sale_lines_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = rows(df.select(sale_line_reason("value"), *sale_line_columns("value")))
    for line, row in zip(lines, got):
        reason, fields = sale_rule(line)
        assert row[0] == reason, line
        if fields is not None:
            assert row[1:] == fields, line


@SETTINGS
@given(st.lists(LINES, min_size=1, max_size=60))
def test_customer_lines_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = rows(df.select(customer_line_reason("value"), *customer_line_columns("value")))
    for line, row in zip(lines, got):
        reason, fields = customer_rule(line)
        assert row[0] == reason, line
        if fields is not None:
            assert row[1:] == fields, line


SALES = st.lists(
    st.tuples(
        st.integers(min_value=-3 * 10**8, max_value=4 * 10**9),
        st.sampled_from(["1", "2", "3", "007"]),
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(SALES)
def test_rollup_equals_brute_force(spark, sales):
    customers = [("1", "x CA"), ("2", "x NY"), ("2", "x AZ"), ("3", "x ca"), ("007", "x 07")]
    states = {}
    for cid, address in customers:
        states[cid] = max(states.get(cid, address[-2:]), address[-2:])
    expected = {}
    for epoch, cid, amount in sales:
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=epoch)
        parts = (t.year, t.month, t.day, t.hour)
        for grain, depth in (("hour", 4), ("day", 3), ("month", 2), ("year", 1), ("state", 0)):
            key = (grain, states[cid], *parts[:depth], *([None] * (4 - depth)))
            expected[key] = expected.get(key, 0) + amount
    c = spark.createDataFrame(customers, "customer_id string, address string")
    s = spark.createDataFrame(sales, "epoch_s bigint, customer_id string, amount int")
    got = {r[:6]: r[6] for r in rows(jobs.rollup(c, s))}
    assert got == expected
    wrapped = {r[:6]: r[6] for r in rows(jobs.rollup(c, s, wrap_int32=True))}
    assert wrapped == {k: ((v + 2**31) % 2**32) - 2**31 for k, v in expected.items()}


ZONES = ["America/Los_Angeles", "Asia/Kolkata", "Australia/Lord_Howe", "UTC"]


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**32), min_size=1, max_size=80))
def test_calendar_parts_equal_zoneinfo(spark, epochs):
    from zoneinfo import ZoneInfo

    from tillroll.functions import calendar_columns, hour_number, hour_parts

    df = spark.createDataFrame([(e,) for e in epochs], "epoch_s bigint")
    for zone in ZONES:
        got = rows(df.select(*calendar_columns("epoch_s", zone)))
        via_hours = rows(df.select(hour_number("epoch_s", zone).alias("h")).select(*hour_parts("h")))
        tz = ZoneInfo(zone)
        expected = []
        for e in epochs:
            t = datetime.datetime.fromtimestamp(e, tz)
            expected.append((t.year, t.month, t.day, t.hour))
        assert got == expected, zone
        assert via_hours == expected, zone

"""Customers who move between exports: changes, sales then and now, and the
stored rollup that follows them. All lines are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from tests.conftest import rows
from tillroll.operators import exports
from tillroll.plans.restated import RestatedRollup, restate_by_exports

FIRST, SECOND, THIRD = date(2015, 12, 31), date(2016, 12, 31), date(2017, 12, 31)
EXPORTS = [
    (FIRST, "1#Ann#1 Elm St CA"),
    (FIRST, "1#Ann#2 Elm St AZ"),  # a second record; the greater state counts
    (FIRST, "2#Bo#2 Elm St NY"),
    (FIRST, "3#Cy"),  # malformed
    (SECOND, "1#Ann#9 Oak Rd TX"),
    (SECOND, "3#Cy#3 Elm St WA"),
    (SECOND, "5#Ed#5 Elm St ca"),
    (THIRD, "1#Ann#1 Elm St CA"),
    (THIRD, "2#Bo#4 Oak Rd NV"),  # missing from the second export
    (THIRD, "3#Cy#3 Elm St WA"),
    (THIRD, "5#Ed#5 Elm St CA"),
]


def at(*day) -> int:
    return int(datetime(*day, tzinfo=timezone.utc).timestamp())


SALES = [
    (at(2015, 6, 1), "1", 1),  # before the first export
    (at(2016, 12, 30), "1", 10),
    (at(2016, 12, 31), "1", 100),  # on the day of an export
    (at(2017, 3, 1), "2", 7),
    (at(2017, 3, 1), "2", -7),
    (at(2018, 3, 1), "3", 5),
    (at(2016, 3, 1), "4", 9),  # in no export
    (-70_000_000_000, "1", 3),  # before the year 1
]


@pytest.fixture(scope="module")
def exported(spark):
    return spark.createDataFrame(EXPORTS, "export_date date, value string")


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, "epoch_s bigint, customer_id string, amount int")


def test_state_changes_compare_with_the_last_export_that_has_the_customer(exported):
    changes = exports.state_changes(exports.export_states(exported))
    assert sorted(rows(changes)) == [
        (SECOND, "1", FIRST, "CA", "TX"),
        (THIRD, "1", SECOND, "TX", "CA"),
        (THIRD, "2", FIRST, "NY", "NV"),
        (THIRD, "5", SECOND, "ca", "CA"),
    ]


def test_sales_then_and_now(exported, sales):
    table = exports.sales_then_and_now(sales, exports.export_states(exported))
    assert sorted(rows(table)) == [
        (2015, "CA", "CA", 1, 1, 1),
        (2016, "CA", "CA", 1, 1, 10),
        (2016, "TX", "CA", 1, 1, 100),
        (2017, "NY", "NV", 1, 2, 0),
        (2018, "WA", "WA", 1, 1, 5),
    ]


def state_totals(table: RestatedRollup) -> dict[str, int]:
    return {row["state"]: row["sales"] for row in table.read().where("grain = 'state'").collect()}


def test_restated_rollup_follows_each_export(spark, exported, sales, tmp_path):
    table = RestatedRollup(spark, str(tmp_path / "t"))
    assert table.add_sales(sales.where("customer_id <> '3'"), "first")
    assert rows(table.read()) == []
    seen = []
    for day in (FIRST, SECOND, THIRD):
        lines = exported.where(exported.export_date == day)
        assert table.apply_export(lines, day)
        seen.append(state_totals(table))
        assert not table.apply_export(lines, day)
        assert state_totals(table) == seen[-1]
    # NY's sales cancel out, so its group stays until they move to NV.
    assert seen == [{"CA": 111, "NY": 0}, {"TX": 111, "NY": 0}, {"CA": 111, "NV": 0}]
    assert table.add_sales(sales.where("customer_id = '3'"), "second")
    assert not table.add_sales(sales.where("customer_id = '3'"), "second")
    assert state_totals(table) == {"CA": 111, "NV": 0, "WA": 5}
    assert [row["customer_id"] for row in table.waiting_sales().collect()] == ["4"]
    with pytest.raises(ValueError, match="older"):
        table.apply_export(exported, date(2016, 1, 1))


@pytest.mark.parametrize("stopped", ["states", "hours"])
def test_restated_rollup_goes_on_after_a_stop_between_its_tables(spark, exported, sales, tmp_path, monkeypatch, stopped):
    root = str(tmp_path / "t")
    table = RestatedRollup(spark, root)
    if stopped == "states":
        table.add_sales(sales, "all")

    def stop(*_):
        raise KeyboardInterrupt

    # The rollup is written last; stop the run right before it.
    monkeypatch.setattr(table.rollup, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        if stopped == "states":
            table.apply_export(exported.where(exported.export_date == FIRST), FIRST)
        else:
            table.add_sales(sales, "all")
    again = RestatedRollup(spark, root)
    again.add_sales(sales, "all")
    restated = restate_by_exports(spark, root, exported)
    assert state_totals(restated) == {"CA": 111, "NV": 0, "WA": 5}
    assert restated.applied_exports() == [FIRST, SECOND, THIRD]

"""Customer-side operators: one state per customer, and who bought.

Customer ids are opaque text compared exactly (``007`` is not ``7``). Repeated
ids collapse to the greatest state in binary (code point) order, so a
customer with two records never multiplies its sales and the choice does
not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.guards import require
from tillroll.functions.states import has_state, is_standard_state, state_of


def customer_states(customers: DataFrame) -> DataFrame:
    """``customer_id, state`` per customer record.

    Uses the ``state`` column when present (parsed lines); otherwise derives
    it from ``address`` and fails the job on an address of fewer than two
    characters.
    """
    if "state" in customers.columns:
        return customers.select("customer_id", "state")
    checked = require(
        customers,
        has_state("address"),
        F.concat(F.lit("address too short for a state, customer "), F.coalesce("customer_id", F.lit("<null>"))),
    )
    return checked.select("customer_id", state_of("address").alias("state"))


def customer_state_lookup(customers: DataFrame) -> DataFrame:
    """One row per distinct ``customer_id`` with its greatest ``state``.

    A plain aggregation: partial ``max`` on the map side, so an id repeated
    many times costs one row per task in the shuffle.
    """
    return customer_states(customers).groupBy("customer_id").agg(F.max("state").alias("state"))


def conflicting_customer_states(customers: DataFrame) -> DataFrame:
    """Customer ids whose records disagree on the state: the distinct
    ``states`` ascending, their ``state_count`` and the ``chosen_state``.

    One aggregation with a single exchange: each task collects the set of
    distinct states per id before the shuffle, so an id with very many
    records ships only its few distinct states.
    """
    per_id = customer_states(customers).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("state")).alias("states")
    )
    return per_id.where(F.size("states") >= 2).select(
        "customer_id",
        "states",
        F.size("states").cast("bigint").alias("state_count"),
        F.array_max("states").alias("chosen_state"),
    )


def active_customers(sales: DataFrame) -> DataFrame:
    """Distinct ``customer_id`` that have at least one sale (any amount)."""
    return sales.select("customer_id").distinct()


def active_customer_states(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer records (``customer_id, state``) of customers who bought;
    repeated records stay repeated.

    The semi-join runs against the distinct buyers, not the sales, so the
    sales are reduced map-side before any shuffle and a hot customer cannot
    skew the join.
    """
    records = customers.select("customer_id", state_of("address").alias("state"))
    return records.join(active_customers(sales), "customer_id", "left_semi")


def inactive_customers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers with no sale at all, with the state the lookup chooses."""
    return customer_state_lookup(customers).join(active_customers(sales), "customer_id", "left_anti")


def nonstandard_state_customers(customers: DataFrame) -> DataFrame:
    """Customer records whose state is not two ASCII upper-case letters
    (``customer_id, address, state``). An address under two characters is
    its own state and is listed too."""
    records = customers.select("customer_id", "address", state_of("address").alias("state"))
    return records.where(~is_standard_state("state"))


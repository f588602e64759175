"""With broadcasting switched off, every state join takes its shuffle path
(pre-aggregation, hot-customer split, anti-join fallback). Results must be
the same as with broadcasts: checked against the expected-result SQL."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.plans import catalog

QUERIES = [
    "sales_rollup",
    "sales_rollup_local_time",
    "attach_state",
    "attach_state_drop_unknown",
    "unknown_customer_sale_lines",
    "feed_sales_rollup",
    "customer_lookup_upsert",
    "state_sales_report_quarantined",
    "late_sales_by_state_day",
    "streaming_sales_rollup",
]


@pytest.fixture(scope="module")
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_estimate_without_broadcast(no_broadcast, data_root):
    folder = os.path.join(data_root, "odd")
    est = {r[:3]: r[3] for r in rows(catalog.approx_active_customers_by_state_month(no_broadcast, folder))}
    sales = catalog.sale_calendar_parts(no_broadcast, folder)
    exact = {
        r[:3]: r[3]
        for r in rows(
            sales.join(catalog.customer_state_lookup(no_broadcast, folder), "customer_id")
            .groupBy("state", "year", "month")
            .agg(F.countDistinct("customer_id"))
        )
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())

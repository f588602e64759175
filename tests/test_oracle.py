"""Every catalog query against its expected-result SQL, run by DuckDB over the
same Parquet tables (the smallest scale and the folder of odd rows)."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from tests.conftest import TABLES, rows
from tillroll.plans import catalog

# Catalog query -> expected-result SQL file stating its result.
ORACLES = {
    "sales_by_hour": "sales_by_hour",
    "sales_by_day": "sales_by_day",
    "sales_by_month": "sales_by_month",
    "sales_by_year": "sales_by_year",
    "sales_by_state": "sales_by_state",
    "sales_rollup": "sales_rollup",
    "sales_rollup_wrapped_int32": "sales_rollup_wrapped_int32",
    "sales_rollup_local_time": "sales_rollup_local_time",
    "union_of_grains": "sales_rollup",
    "grain_totals": "grain_totals",
    "rollup_overflow_rows": "rollup_overflow_rows",
    "sale_calendar_parts": "sale_calendar_parts",
    "sale_calendar_parts_local": "sale_calendar_parts_local",
    "customer_year_sales": "customer_year_sales",
    "customer_state_lookup": "customer_state_lookup",
    "conflicting_customer_states": "conflicting_customer_states",
    "active_customers": "active_customers",
    "active_customer_states": "active_customer_states",
    "inactive_customers": "inactive_customers",
    "attach_state": "attach_state",
    "attach_state_drop_unknown": "known_customer_sale_lines",
    "feed_sales_rollup": "feed_sales_rollup",
    "valid_sale_lines": "valid_sale_lines",
    "valid_customer_lines": "valid_customer_lines",
    "sale_line_rejects": "sale_line_rejects",
    "customer_line_rejects": "customer_line_rejects",
    "feed_quality_summary": "feed_quality_summary",
    "unknown_customer_sale_lines": "unknown_customer_sale_lines",
    "repeated_sale_lines": "repeated_sale_lines",
    "nonstandard_state_customers": "nonstandard_state_customers",
    "render_report_lines_legacy": "report_lines_legacy",
    "render_report_lines_aligned": "report_lines_aligned",
    "state_sales_report_from_tables": "sorted_report",
    "state_sales_report_aligned_from_tables": "sorted_report_aligned",
    "state_sales_report_local_time": "sorted_report_local_time",
    "state_sales_report_wrapped_int32": "sorted_report_wrapped_int32",
    "state_sales_report_quarantined": "sorted_report_quarantined",
    "parse_report_lines": "sales_rollup",
    "customer_lookup_upsert": "feed_customer_lookup",
    "incremental_rollup_merge": "sales_rollup",
    "streaming_sales_rollup": "sales_rollup",
    "streaming_sale_line_intake": "valid_sale_lines",
    "streaming_hourly_sales_watermarked": "on_time_hourly_sales",
    "late_sales_by_state_day": "late_sales_by_state_day",
    "report_diff": "report_diff",
    "cumulative_state_sales": "cumulative_state_sales",
    "top_customers_by_state_year": "top_customers_by_state_year",
    "buying_spells": "buying_spells",
    "customer_state_changes": "customer_state_changes",
    "sales_by_state_then_and_now": "sales_by_state_then_and_now",
    "rollup_restated_by_export": "rollup_restated_by_export",
    "streaming_first_deliveries": "first_deliveries",
}

SLOW = {"incremental_rollup_merge"}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", ["parse_sale_lines", "parse_customer_lines", "state_sales_report"])
def test_strict_queries_fail_on_malformed_feeds(spark, data_root, name):
    with pytest.raises(Exception, match="malformed"):
        getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")).collect()

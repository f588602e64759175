"""DataFrame-to-DataFrame operators over customers, sales and rollups."""

from tillroll.operators.aggregate import (
    GRAINS,
    ROLLUP_COLUMNS,
    approx_active_customers,
    customer_hour_sales,
    grain_totals,
    overflow_rows,
    sales_by_grain,
    sales_rollup,
    state_hour_sales,
    union_of_grains,
    wrapped_rollup,
)
from tillroll.operators.enrich import add_calendar, attach_state, customer_year_sales, sales_with_state
from tillroll.operators.lookup import (
    active_customer_states,
    active_customers,
    conflicting_customer_states,
    customer_state_lookup,
    customer_states,
    inactive_customers,
    nonstandard_state_customers,
)
from tillroll.operators.quality import feed_quality_summary, repeated_lines, unknown_customer_sales

__all__ = [
    "GRAINS",
    "ROLLUP_COLUMNS",
    "active_customer_states",
    "active_customers",
    "add_calendar",
    "approx_active_customers",
    "attach_state",
    "conflicting_customer_states",
    "customer_hour_sales",
    "customer_state_lookup",
    "customer_states",
    "customer_year_sales",
    "feed_quality_summary",
    "grain_totals",
    "inactive_customers",
    "nonstandard_state_customers",
    "overflow_rows",
    "repeated_lines",
    "sales_by_grain",
    "sales_rollup",
    "sales_with_state",
    "state_hour_sales",
    "union_of_grains",
    "unknown_customer_sales",
    "wrapped_rollup",
]

"""Column expressions shared by the operators: calendar parts, states,
line fields and validity, report rendering, and guards that fail a job."""

from tillroll.functions.calendar import (
    CALENDAR_PARTS,
    calendar_columns,
    executor_zone,
    hour_number,
    hour_parts,
    wall_clock,
)
from tillroll.functions.guards import require
from tillroll.functions.lines import (
    customer_line_columns,
    customer_line_reason,
    sale_line_columns,
    sale_line_reason,
)
from tillroll.functions.render import HEADER, report_line, wrap_int32
from tillroll.functions.states import has_state, is_standard_state, state_of

__all__ = [
    "CALENDAR_PARTS",
    "HEADER",
    "calendar_columns",
    "customer_line_columns",
    "customer_line_reason",
    "executor_zone",
    "has_state",
    "hour_number",
    "hour_parts",
    "is_standard_state",
    "report_line",
    "require",
    "sale_line_columns",
    "sale_line_reason",
    "state_of",
    "wall_clock",
    "wrap_int32",
]

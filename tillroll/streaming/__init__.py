"""Structured Streaming jobs: a rollup kept current as sales land, intake
of raw sales lines with a quarantine, and hourly totals that close 48 hours
after each hour ends. All restart from their checkpoints without losing or
double-counting a row."""

from tillroll.streaming.hourly import start_hourly_sales
from tillroll.streaming.intake import start_sale_line_intake
from tillroll.streaming.rollup import start_rollup_stream

__all__ = ["start_hourly_sales", "start_rollup_stream", "start_sale_line_intake"]

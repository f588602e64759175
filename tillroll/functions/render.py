"""Rendering of rollup rows as report lines, and 32-bit totals.

A report line is the state, the calendar parts and the total joined by
``#``, with empty slots for rolled-up parts and numbers in plain decimal.
The ``legacy`` layout writes year rows with one extra empty field
(``AK#2016#####123458``, seven fields), as long-standing reports do; the
``aligned`` layout always writes six fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First line of every text report.
HEADER = "state#year#month#day#hour#sales"

LAYOUTS = ("legacy", "aligned")

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_int32(total: str | Column) -> Column:
    """A 64-bit total reduced to signed 32-bit two's complement,
    ``((t + 2^31) mod 2^32) - 2^31``, the value that adding the amounts one
    by one in a 32-bit integer gives. Computed without any overflow."""
    w = F.pmod(_col(total), F.lit(_TWO_32))
    return F.when(w >= F.lit(_TWO_31), w - F.lit(_TWO_32)).otherwise(w)


def report_line(layout: str = "legacy") -> Column:
    """The report line of a rollup row with columns ``grain``, ``state``,
    ``year``, ``month``, ``day``, ``hour`` and ``sales``."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    fields = [F.coalesce(F.col("state"), F.lit(""))]
    fields += [F.coalesce(F.col(p).cast("string"), F.lit("")) for p in ("year", "month", "day", "hour")]
    if layout == "legacy":
        # concat_ws skips nulls, so only year rows get the extra field.
        fields.append(F.when(F.col("grain") == "year", F.lit("")))
    fields.append(F.col("sales").cast("string"))
    return F.concat_ws("#", *fields)

"""Fields and validity of raw ``#``-delimited input lines.

Lines have no header, quoting or escaping. A sales line is
``epoch_seconds#customer_id#amount``: it is split at its first two ``#``, so a
further ``#`` stays in the amount and makes the line invalid. A customer line
is ``id#name#address[#remainder]``: it is split at its first three ``#``, and a
``#`` inside the name shifts the fields as it falls.

Numbers are an optional sign and ASCII digits only (``\\z`` rather than ``$``
so a trailing carriage return is not accepted), and must fit the column type.
``try_cast`` alone would accept blanks around a number, hence the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.states import has_state, state_of

# An optional sign followed by ASCII digits, and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

SALE_REASONS = ("fields", "epoch", "amount")
CUSTOMER_REASONS = ("fields", "address")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_number(text: Column, sql_type: str) -> Column:
    """The number written in ``text``, or null when it is not a valid one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def _sale_parts(value: Column) -> Column:
    return F.split(value, "#", 3)


def sale_line_columns(value: str | Column = "value") -> list[Column]:
    """``epoch_s``, ``customer_id`` and ``amount`` of a sales line; the
    numbers are null when the line is invalid."""
    parts = _sale_parts(_col(value))
    return [
        _whole_number(F.get(parts, 0), "bigint").alias("epoch_s"),
        F.get(parts, 1).alias("customer_id"),
        _whole_number(F.get(parts, 2), "int").alias("amount"),
    ]


def sale_line_reason(value: str | Column = "value") -> Column:
    """Why a sales line is invalid, or null when it is valid.

    The first failing check wins: ``fields`` (fewer than three fields,
    blank lines included), ``epoch`` (not a signed 64-bit integer), then
    ``amount`` (not a signed 32-bit integer).
    """
    v = _col(value)
    parts = _sale_parts(v)
    return (
        F.when(v.isNull() | (F.size(parts) < 3), F.lit("fields"))
        .when(_whole_number(F.get(parts, 0), "bigint").isNull(), F.lit("epoch"))
        .when(_whole_number(F.get(parts, 2), "int").isNull(), F.lit("amount"))
    )


def _customer_parts(value: Column) -> Column:
    return F.split(value, "#", 4)


def customer_line_columns(value: str | Column = "value") -> list[Column]:
    """``customer_id``, ``address`` and ``state`` of a customer line."""
    parts = _customer_parts(_col(value))
    address = F.get(parts, 2)
    return [
        F.get(parts, 0).alias("customer_id"),
        address.alias("address"),
        state_of(address).alias("state"),
    ]


def customer_line_reason(value: str | Column = "value") -> Column:
    """Why a customer line is invalid, or null when it is valid:
    ``fields`` (fewer than three fields, blank lines included), else
    ``address`` (an address of fewer than two characters)."""
    v = _col(value)
    parts = _customer_parts(v)
    return F.when(v.isNull() | (F.size(parts) < 3), F.lit("fields")).when(
        ~has_state(F.get(parts, 2)), F.lit("address")
    )

"""The state of a customer: the last two characters of the address.

Characters are Unicode code points. Nothing is trimmed, upper-cased or
validated, so ``"Town CA "`` gives ``"A "`` and ``"ca"`` stays ``"ca"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_of(address: str | Column) -> Column:
    """Last two characters of the address (the whole address if shorter)."""
    return F.right(_col(address), F.lit(2))


def has_state(address: str | Column) -> Column:
    """True when the address has at least two characters."""
    return F.char_length(_col(address)) >= 2


def is_standard_state(state: str | Column) -> Column:
    """True when the state is exactly two ASCII upper-case letters."""
    return _col(state).rlike(r"^[A-Z]{2}\z")

"""Guards that fail a Spark job on a broken invariant.

``require`` keeps every row and raises as soon as one row breaks the
condition. It is a filter on ``assert_true(...) IS NULL``, which the
optimizer cannot drop the way it drops an unread ``raise_error`` column, so
the check runs on every row that reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, condition: Column, message: str | Column) -> DataFrame:
    """Return ``df`` unchanged, failing the job on the first row where
    ``condition`` is false or null. ``message`` may be a column, so the error
    can name the offending value."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.assert_true(condition, msg).isNull())

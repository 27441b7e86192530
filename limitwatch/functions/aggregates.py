"""Aggregation expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def latest_value_struct(value_col: str, date_col: str) -> Column:
    """Build a struct whose maximum holds the latest non-null value in a log.

    Entries are ordered by date (nulls first), then load time, then value. This is a total order,
    so the maximum is deterministic regardless of partitioning or task retries.
    """
    return F.when(
        F.col(value_col).isNotNull(), F.struct(date_col, "loaded_at", value_col)
    )

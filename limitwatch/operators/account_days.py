"""Look up preceding and following events across logs without joining them.

The logs are first aggregated by account and day, with partial aggregation before the shuffle.
Window partition size is then bounded by the number of days, regardless of account skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.operators.accounts import (
    ACCOUNT,
    union_tables,
    select_non_null_accounts,
)

DAY = "day"


def select_dated_events(
    df: DataFrame, date_col: str, *extra_cols: str, **counters: Column | int
) -> DataFrame:
    """Select rows with a non-null account and date, adding an increment column per counter."""
    counter_cols = [
        F.lit(increment).cast("long").alias(name)
        for name, increment in counters.items()
    ]
    return select_non_null_accounts(
        df, F.col(date_col).alias(DAY), *extra_cols, *counter_cols
    ).where(F.col(DAY).isNotNull())


def aggregate_account_days(*logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group the logs by account, day and `by`, summing every other column (0 if all null)."""
    events = union_tables(*logs)
    keys = [ACCOUNT, DAY, *by]
    sum_aggs = [total(name).alias(name) for name in events.columns if name not in keys]
    return events.groupBy(*keys).agg(*sum_aggs) if sum_aggs else events.distinct()


def account_day_window(*by: str) -> WindowSpec:
    """Return a cumulative window through the current day, partitioned by account and `by`."""
    return Window.partitionBy(ACCOUNT, *by).orderBy(DAY)


def last_day_with(counter_col: str) -> Column:
    """Return the account's latest day with a positive counter, on or before the current day."""
    return F.max(F.when(F.col(counter_col) > 0, F.col(DAY))).over(account_day_window())


def next_day_with(counter_col: str) -> Column:
    """Return the account's earliest day with a positive counter, on or after the current day."""
    # A descending window takes one pass; an unbounded-following frame is recomputed for each row.
    descending_window = Window.partitionBy(ACCOUNT).orderBy(F.desc(DAY))
    return F.min(F.when(F.col(counter_col) > 0, F.col(DAY))).over(descending_window)

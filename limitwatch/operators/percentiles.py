"""Exact percentiles of integer day counts, computed from a histogram to avoid sorting all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_percentiles(
    df: DataFrame, keys: Sequence[str], days_col: str, **percents: int
) -> DataFrame:
    """Return each group's row count (`rows`), non-null count (`measured`) and `days_col` percentiles.

    Uses the nearest-rank method: the smallest value with at least the given percentage of non-null
    values at or below it. Rows are counted per value first, so only distinct values are sorted.
    """
    group_window = Window.partitionBy(*keys)
    non_null_count = F.sum(
        F.when(F.col(days_col).isNotNull(), F.col("count")).otherwise(0)
    )
    histogram = df.groupBy(*keys, days_col).count()
    histogram = histogram.withColumns(
        {
            "reached": non_null_count.over(group_window.orderBy(days_col)),
            "measured": non_null_count.over(group_window),
        }
    )
    scaled_cumulative_count = F.col("reached") * 100
    value = F.col(days_col)
    percentiles = [
        F.min(
            F.when(scaled_cumulative_count >= F.col("measured") * percent, value)
        ).alias(name)
        for name, percent in percents.items()
    ]
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("rows"), F.max("measured").alias("measured"), *percentiles
    )

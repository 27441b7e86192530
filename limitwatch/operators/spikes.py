"""Detect spikes in the daily fault rate relative to a trailing baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds


def mark_spikes(
    daily_df: DataFrame,
    date_col: str,
    cases: str,
    faults: str,
    *,
    baseline_days: int = 28,
    min_faults: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Compare each day's fault rate with the rate over the preceding `baseline_days` calendar days.

    `daily_df` has one row per date, which keeps the unpartitioned window small. Adds `wrong_rate`,
    `baseline_rate` and `is_spike`. A spike has at least `min_faults` faults and a rate above
    `factor` times the baseline.
    """
    baseline_window = Window.orderBy(F.unix_date(date_col)).rangeBetween(
        -baseline_days, -1
    )
    baseline_cases = F.sum(cases).over(baseline_window)
    baseline_faults = F.sum(faults).over(baseline_window)

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    # Cross-multiply to avoid rounding: a rate of exactly `factor` times the baseline is not a spike.
    exceeds_threshold = to_decimal(F.col(faults)) * baseline_cases > to_decimal(
        baseline_faults * factor
    ) * F.col(cases)
    return daily_df.withColumns(
        {
            "wrong_rate": F.col(faults) / F.col(cases),
            "baseline_rate": baseline_faults / baseline_cases,
            "is_spike": holds((F.col(faults) >= min_faults) & exceeds_threshold),
        }
    )

"""Forecast daily call volumes over the coming weeks for call centre staffing.

Calls peak a few days after a mailing and decay over two months, and the call centre's weekly
schedule shifts them from weekends to Mondays. Daily volume is modelled as a per-weekday baseline
plus the offers mailed in each lag bucket, scaled by the weekday's average call volume.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.functions.dates import LAST_PLACEHOLDER_DATE
from limitwatch.operators.accounts import union_tables
from limitwatch.runtime import checkpoint_dataframe
from limitwatch.sources.tables import read_tables

# Inclusive ranges of days since a mailing. Each bucket gets its own regression coefficient.
_MAILING_LAG_BUCKETS = (
    (0, 1),
    (2, 3),
    (4, 6),
    (7, 9),
    (10, 13),
    (14, 20),
    (21, 27),
    (28, 55),
)


def _build_daily_counts(
    base: DataFrame, call_record: DataFrame, start: str, days: int
) -> DataFrame:
    """Count calls and offers per `day`, an offset from `start`, filling missing days with 0.

    The series begins at the first call or offer with a non-placeholder date.
    """

    def count_by_day(df: DataFrame, date_col: str, count_col: str) -> DataFrame:
        day = F.datediff(date_col, F.lit(start).cast("date"))
        is_valid_date = F.col(date_col) > F.lit(LAST_PLACEHOLDER_DATE).cast("date")
        valid_rows = df.where(is_valid_date & (day < days))
        return valid_rows.groupBy(day.alias("day")).agg(F.count("*").alias(count_col))

    counts = union_tables(
        count_by_day(call_record, "call_date", "calls"),
        count_by_day(base, "offer_date", "offers"),
    )
    day_range = F.sequence(F.least(F.min("day"), F.lit(0)), F.lit(days - 1))
    date_spine = counts.agg(day_range.alias("days")).select(
        F.explode("days").alias("day")
    )
    totals = (total(count_col).alias(count_col) for count_col in ("calls", "offers"))
    return union_tables(counts, date_spine).groupBy("day").agg(*totals)


def _with_features(daily_counts: DataFrame) -> DataFrame:
    """Add `features` and `is_history`. To avoid leakage, neither uses calls from day 0 onward."""
    day = F.col("day")
    weekday = F.pmod("day", F.lit(7))
    day_window = Window.orderBy("day")
    lagged_offers = [
        F.coalesce(
            F.sum("offers").over(day_window.rangeBetween(-max_lag, -min_lag)), F.lit(0)
        )
        for min_lag, max_lag in _MAILING_LAG_BUCKETS
    ]
    calls_started = F.sum("calls").over(day_window) > 0
    daily = daily_counts.withColumns(
        {"mailed": F.array(*lagged_offers), "is_history": (day < 0) & calls_started}
    )
    weekday_avg = F.avg(F.when(F.col("is_history"), F.col("calls"))).over(
        Window.partitionBy(weekday)
    )
    features = F.concat(
        F.transform("mailed", lambda offers: offers * F.col("usual_calls")),
        F.array(*((weekday == i).cast("double") for i in range(7))),
    )
    daily = daily.withColumn("usual_calls", F.coalesce(weekday_avg, F.lit(0.0)))
    return daily.select(
        "day", "calls", "is_history", array_to_vector(features).alias("features")
    )


def forecast_call_volume(
    base: DataFrame, call_record: DataFrame, start: str, days: int = 28
) -> DataFrame:
    """Return forecast and actual call counts for `days` days from `start`, an ISO date.

    The model is trained on all calls before `start` and on the mailing schedule, which is known in
    advance. Both tables are aggregated by day first, so training cost is independent of campaign
    size.
    """
    daily_features = checkpoint_dataframe(
        _with_features(_build_daily_counts(base, call_record, start, days))
    )
    history = daily_features.where("is_history")
    future = daily_features.where(F.col("day") >= 0)
    if history.isEmpty():
        future = future.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(labelCol="calls", regParam=1e-3, solver="normal")
        future = regression.fit(history).transform(future)
    return future.select(
        F.date_add(F.lit(start).cast("date"), "day").alias("call_date"),
        F.col("calls").alias("actual_calls"),
        F.greatest("prediction", F.lit(0.0)).alias("forecast_calls"),
    )


def run_call_volume_forecast(
    spark: SparkSession, data_dir: str, start: str = "2024-09-01"
) -> DataFrame:
    """Forecast four weeks of daily calls from past calls and the mailing schedule."""
    return forecast_call_volume(
        *read_tables(spark, data_dir, "base", "call_record"), start
    )

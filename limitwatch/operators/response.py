"""Campaign response metrics: call volume, response rates and time to respond."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.operators.account_days import (
    DAY,
    aggregate_account_days,
    select_dated_events,
    account_day_window,
    next_day_with,
)
from limitwatch.operators.accounts import ACCOUNT, distinct_accounts
from limitwatch.sources.tables import read_table, read_tables

DAYS_PER_WEEK = 7


def campaign_population(base: DataFrame) -> DataFrame:
    """Return a single-row count of offers with a non-null account, including duplicates."""
    return base.agg(F.count(ACCOUNT).alias("total_population"))


def run_campaign_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that were mailed."""
    return campaign_population(read_table(spark, data_dir, "base"))


def daily_call_volume(call_record: DataFrame) -> DataFrame:
    """Count calls with a non-null account per call date. Null dates form their own group."""
    return call_record.groupBy("call_date").agg(F.count(ACCOUNT).alias("number_calls"))


def run_daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per day, including repeat calls."""
    return daily_call_volume(read_table(spark, data_dir, "call_record"))


def daily_responders(call_record: DataFrame) -> DataFrame:
    """Count distinct accounts per call date. Here `number_calls` counts callers, not calls.

    Calls are deduplicated by date and account before the final count, so neither a busy day
    nor a frequent caller causes skew.
    """
    return call_record.groupBy("call_date").agg(
        F.count_distinct(ACCOUNT).alias("number_calls")
    )


def run_daily_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct accounts that called on each day."""
    return daily_responders(read_table(spark, data_dir, "call_record"))


def cumulative_response_rate(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Return daily responders, first-time responders and the cumulative rate for offered accounts.

    `response_rate` is the share of all offered accounts that have called up to that date, including
    calls before the offer. The running total's window processes only one row per day.
    """
    offered_accounts = distinct_accounts(base)
    daily_counts = (
        aggregate_account_days(select_dated_events(call_record, "call_date"))
        .withColumn("is_first", F.row_number().over(account_day_window()) == 1)
        .join(offered_accounts, ACCOUNT, "left_semi")
        .groupBy(F.col(DAY).alias("call_date"))
        .agg(
            F.count("*").alias("responders"),
            F.count_if("is_first").alias("new_responders"),
        )
    )
    cumulative_responders = F.sum("new_responders").over(Window.orderBy("call_date"))
    population = offered_accounts.agg(F.count("*")).scalar()
    return daily_counts.withColumn(
        "cumulative_responders", cumulative_responders
    ).withColumn("response_rate", F.try_divide("cumulative_responders", population))


def run_cumulative_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of offered accounts that have responded by each date."""
    return cumulative_response_rate(
        *read_tables(spark, data_dir, "base", "call_record")
    )


def rolling_weekly_responders(call_record: DataFrame) -> DataFrame:
    """Count exact distinct callers and total calls in the seven-day window ending on each day.

    A call day counts its account only in windows that end before the account's next call day.
    A plain sum then counts each account once per window, and only daily aggregates, not
    individual calls, are exploded across the seven windows.
    """
    days_to_next_call = F.datediff(F.lead(DAY).over(account_day_window()), DAY)
    span_counts = (
        aggregate_account_days(select_dated_events(call_record, "call_date", calls=1))
        .withColumn("span", F.least(days_to_next_call, F.lit(DAYS_PER_WEEK)))
        .groupBy(DAY, "span")
        .agg(F.count("*").alias("accounts"), F.sum("calls").alias("calls"))
    )
    return (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add(DAY, "age").alias("week_end"))
        .agg(
            total(F.when(F.col("age") < F.col("span"), F.col("accounts"))).alias(
                "responders"
            ),
            F.sum("calls").alias("calls"),
        )
    )


def run_rolling_weekly_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct callers over a rolling seven-day window."""
    return rolling_weekly_responders(read_table(spark, data_dir, "call_record"))


def offer_wave_response_curve(base: DataFrame, call_record: DataFrame) -> DataFrame:
    """Count responding accounts by offer date and weeks from the offer to their first call.

    A wave is the cohort of distinct accounts mailed on one day; calls before that day are ignored.
    `cumulative_rate` is the share of the wave that has responded by the end of the week.
    """
    account_days = aggregate_account_days(
        select_dated_events(base, "offer_date", offers=1),
        select_dated_events(call_record, "call_date", calls=1),
    )
    week_no = F.floor(F.datediff(next_day_with("calls"), DAY) / DAYS_PER_WEEK).cast(
        "int"
    )
    weekly_counts = (
        account_days.withColumn("week_no", week_no)
        .where(F.col("offers") > 0)
        .groupBy(F.col(DAY).alias("offer_date"), "week_no")
        .agg(F.count("*").alias("responders"))
    )
    # Non-responders have a null week. Include them in the wave size before filtering them out.
    wave_window = Window.partitionBy("offer_date")
    cumulative_responders = F.sum("responders").over(wave_window.orderBy("week_no"))
    return (
        weekly_counts.withColumn("wave_size", F.sum("responders").over(wave_window))
        .where(F.col("week_no").isNotNull())
        .select("offer_date", "week_no", "wave_size", "responders")
        .withColumn("cumulative_rate", cumulative_responders / F.col("wave_size"))
    )


def run_offer_wave_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the weekly response curve for each mailing."""
    return offer_wave_response_curve(
        *read_tables(spark, data_dir, "base", "call_record")
    )

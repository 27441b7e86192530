"""Call centre reports on repeat calls and callers awaiting a decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import latest_value_struct
from limitwatch.functions.checks import is_decided
from limitwatch.operators.account_days import (
    DAY,
    aggregate_account_days,
    select_dated_events,
    account_day_window,
    last_day_with,
)
from limitwatch.operators.accounts import (
    ACCOUNT,
    distinct_accounts,
    select_by_account,
    select_non_null_accounts,
)
from limitwatch.operators.skew import repeat_rows
from limitwatch.sources.tables import read_table, read_tables


def call_episodes(call_record: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each account's calls into one row per episode, split on gaps over `max_gap_days`.

    `talk_seconds` excludes dropped and untimed calls, whose duration is 0 or less.
    """
    talk_seconds = F.greatest("call_seconds", F.lit(0))
    daily_calls = aggregate_account_days(
        select_dated_events(
            call_record, "call_date", calls=1, talk_seconds=talk_seconds
        )
    )
    gap_days = F.datediff(DAY, F.lag(DAY).over(account_day_window()))
    return (
        daily_calls.withColumn("starts", gap_days.isNull() | (gap_days > max_gap_days))
        .withColumn(
            "episode_no", F.count_if("starts").over(account_day_window()).cast("int")
        )
        .groupBy(ACCOUNT, "episode_no")
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.sum("calls").alias("calls"),
            F.sum("talk_seconds").alias("talk_seconds"),
        )
    )


def run_call_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeat calls into episodes to distinguish ongoing requests from separate contacts."""
    return call_episodes(read_table(spark, data_dir, "call_record"))


def decision_last_call(decision: DataFrame, call_record: DataFrame) -> DataFrame:
    """Return each decision row with the count and latest date of calls on or before its date.

    Duplicate decisions are collapsed into one row with a count and expanded again at the end.
    A decision with a null account or date has no prior calls.
    """
    decisions = select_by_account(
        decision,
        F.col("decision_date").alias(DAY),
        "decision_status",
        F.lit(1).alias("copies"),
    )
    daily_counts = aggregate_account_days(
        decisions,
        select_dated_events(call_record, "call_date", calls=1),
        by=["decision_status"],
    )
    with_call_history = daily_counts.select(
        F.col(ACCOUNT).alias("acct_decision_id"),
        "decision_status",
        F.col(DAY).alias("decision_date"),
        F.sum("calls").over(account_day_window()).alias("prior_calls"),
        last_day_with("calls").alias("last_call_date"),
        "copies",
    )
    wait_days = F.datediff("decision_date", "last_call_date")
    return repeat_rows(with_call_history, "copies").withColumn("wait_days", wait_days)


def run_decision_last_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the prior call count and days since the last call for each decision."""
    return decision_last_call(*read_tables(spark, data_dir, "decision", "call_record"))


def undecided_callers(
    base: DataFrame, call_record: DataFrame, decision: DataFrame
) -> DataFrame:
    """Return offered accounts with calls but no decision, with the latest agent note untruncated.

    Calls are aggregated to one row per account before the join.
    """
    callers = (
        select_non_null_accounts(call_record, "call_date", "loaded_at", "call_note")
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("calls"),
            F.min("call_date").alias("first_call_date"),
            F.max("call_date").alias("last_call_date"),
            F.max(latest_value_struct("call_note", "call_date"))["call_note"].alias(
                "last_note"
            ),
        )
    )
    undecided_accounts = distinct_accounts(base).join(
        distinct_accounts(decision.where(is_decided())), ACCOUNT, "left_anti"
    )
    return callers.join(undecided_accounts, ACCOUNT)


def run_undecided_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offered accounts that called but were never given a decision."""
    return undecided_callers(
        *read_tables(spark, data_dir, "base", "call_record", "decision")
    )


def daily_decision_backlog(call_record: DataFrame, decision: DataFrame) -> DataFrame:
    """Return daily counts of opened and closed requests, with the end-of-day backlog.

    Each account has one request, opened by its first dated call and closed by its first decision
    on or after that day. The running sum processes only one row per calendar day.
    """
    first_calls = (
        select_dated_events(call_record, "call_date")
        .groupBy(ACCOUNT)
        .agg(F.min(DAY).alias("opens"))
    )
    decision_days = aggregate_account_days(
        select_dated_events(decision.where(is_decided()), "decision_date")
    )
    requests = (
        first_calls.join(decision_days, ACCOUNT, "left")
        .groupBy(ACCOUNT, "opens")
        .agg(F.min(F.when(F.col(DAY) >= F.col("opens"), F.col(DAY))).alias("closes"))
    )
    daily_counts = (
        requests.select(
            F.posexplode(F.array("opens", "closes")).alias("step", "backlog_date")
        )
        .where(F.col("backlog_date").isNotNull())
        .groupBy("backlog_date")
        .agg(
            F.count_if(F.col("step") == 0).alias("opened"),
            F.count_if(F.col("step") == 1).alias("closed"),
        )
    )
    net_change = F.col("opened") - F.col("closed")
    return daily_counts.withColumn(
        "backlog", F.sum(net_change).over(Window.orderBy("backlog_date"))
    )


def run_daily_decision_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the callers who are still waiting for a decision at the end of each day."""
    return daily_decision_backlog(
        *read_tables(spark, data_dir, "call_record", "decision")
    )

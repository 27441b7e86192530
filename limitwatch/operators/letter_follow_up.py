"""Match letters to the decisions that precede them and the calls that follow them.

Each report makes a single pass over daily account aggregates (see `aggregate_account_days`)
instead of joining the event tables row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.aggregates import total
from limitwatch.functions.checks import (
    template_decision_status,
    is_approved,
    is_decided,
    is_declined,
    language_check_result,
)
from limitwatch.functions.dates import month_label, truncate_to_month
from limitwatch.operators.account_days import (
    DAY,
    aggregate_account_days,
    select_dated_events,
    account_day_window,
    last_day_with,
    next_day_with,
)
from limitwatch.operators.accounts import ACCOUNT
from limitwatch.operators.percentiles import day_percentiles
from limitwatch.operators.skew import repeat_rows
from limitwatch.sources.tables import read_tables


def decision_letter_match(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Count each account's letters from each decision date up to, but excluding, the next one.

    No letter is counted twice. Undated letters and those before the first decision are excluded.
    """
    daily_counts = aggregate_account_days(
        select_dated_events(decision.where(is_decided()), "decision_date", decisions=1),
        select_dated_events(letter, "letter_trigger_date", letters=1),
    )
    # On the last row of a decision period, `next_day` is the next decision date, if any.
    decision_periods = daily_counts.withColumns(
        {
            "decision_date": last_day_with("decisions"),
            "next_day": F.lead(DAY).over(account_day_window()),
        }
    )
    return (
        decision_periods.where(F.col("decision_date").isNotNull())
        .groupBy(F.col(ACCOUNT).alias("acct_decision_id"), "decision_date")
        .agg(
            F.max_by("next_day", DAY).alias("next_decision_date"),
            F.sum("letters").alias("letters"),
            F.min(F.when(F.col("letters") > 0, F.col(DAY))).alias("first_letter_date"),
        )
        .withColumn("lag_days", F.datediff("first_letter_date", "decision_date"))
    )


def run_decision_letter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each letter to the latest decision as of its date, so appeals are checked separately."""
    return decision_letter_match(*read_tables(spark, data_dir, "decision", "letter"))


def letter_lag_percentiles(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from decision to next letter, per outcome and month.

    A case is a distinct (account, day, outcome). It counts as `notified` if the account has a
    letter on or after that day.
    """
    outcomes = decision.where(is_approved() | is_declined())
    daily_counts = aggregate_account_days(
        select_dated_events(outcomes, "decision_date", "decision_status"),
        select_dated_events(letter, "letter_trigger_date", letters=1),
        by=["decision_status"],
    )
    cases = daily_counts.select(
        "decision_status",
        truncate_to_month(DAY).alias("decision_month"),
        F.datediff(next_day_with("letters"), DAY).alias("lag"),
    ).where(is_decided())
    lag_percentiles = day_percentiles(
        cases,
        ["decision_status", "decision_month"],
        "lag",
        p50_days=50,
        p90_days=90,
        p99_days=99,
        max_days=100,
    )
    return lag_percentiles.withColumnsRenamed(
        {"rows": "cases", "measured": "notified"}
    ).withColumn("decision_month", month_label("decision_month"))


def run_letter_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long account holders wait for their letter, by outcome and month."""
    return letter_lag_percentiles(*read_tables(spark, data_dir, "decision", "letter"))


def letter_outcome_conflicts(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Return letter rows that contradict the account's latest decision as of the letter date.

    If that decision date has both an approval and a decline, neither letter type is a conflict.
    """
    daily_counts = aggregate_account_days(
        select_dated_events(
            decision.where(is_approved() | is_declined()),
            "decision_date",
            approvals=is_approved(),
            declines=is_declined(),
        ),
        select_dated_events(
            letter.where(F.col("letter_code").isin(*codes.TEMPLATES)),
            "letter_trigger_date",
            "letter_code",
            copies=1,
        ),
        by=["letter_code"],
    )
    daily_counts = daily_counts.withColumns(
        {
            "approved_on": last_day_with("approvals"),
            "declined_on": last_day_with("declines"),
        }
    )
    approved_on = F.col("approved_on")
    declined_on = F.col("declined_on")
    decided_on = F.greatest(approved_on, declined_on)
    latest_status = F.when(~declined_on.eqNullSafe(decided_on), codes.APPROVED).when(
        ~approved_on.eqNullSafe(decided_on), codes.DECLINED
    )
    conflicts = daily_counts.where(latest_status != template_decision_status()).select(
        F.col(ACCOUNT).alias("account_number"),
        "letter_code",
        F.col(DAY).alias("letter_trigger_date"),
        decided_on.alias("decision_date"),
        latest_status.alias("decision_status"),
        "copies",
    )
    return repeat_rows(conflicts, "copies")


def run_letter_outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approval letters that follow a decline, and decline letters that follow an approval."""
    return letter_outcome_conflicts(*read_tables(spark, data_dir, "decision", "letter"))


def calls_after_letters(
    letter: DataFrame, call_record: DataFrame, within_days: int = 14
) -> DataFrame:
    """Count follow-up calls and the letters that had any, per letter month and language result.

    Follow-up calls are the account's calls from 1 to `within_days` days after the letter.
    """
    checked_letters = letter.withColumn("check_language", language_check_result())
    daily_counts = aggregate_account_days(
        select_dated_events(
            checked_letters, "letter_trigger_date", "check_language", letters=1
        ),
        select_dated_events(call_record, "call_date", calls=1),
        by=["check_language"],
    )
    call_window = (
        Window.partitionBy(ACCOUNT)
        .orderBy(F.unix_date(DAY))
        .rangeBetween(1, within_days)
    )
    letter_count = F.col("letters")
    call_count = F.col("later_calls")
    monthly_counts = (
        daily_counts.withColumn("later_calls", F.sum("calls").over(call_window))
        .where(letter_count > 0)
        .groupBy(truncate_to_month(DAY).alias("letter_month"), "check_language")
        .agg(
            F.sum(letter_count).alias("letters"),
            total(F.when(call_count > 0, letter_count)).alias("letters_with_call"),
            total(letter_count * call_count).alias("calls"),
        )
    )
    return monthly_counts.withColumns(
        {
            "letter_month": month_label("letter_month"),
            "call_back_rate": F.col("letters_with_call") / letter_count,
        }
    )


def run_calls_after_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare callback rates for letters in the wrong and the correct language."""
    return calls_after_letters(*read_tables(spark, data_dir, "letter", "call_record"))

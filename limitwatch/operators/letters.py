"""Check that a letter was sent after each decision, in the account holder's language.

The row-level reports keep every combination of an account's offer, decision and letter rows, so
duplicates fan out in the joins. They compare calendar months; the monitoring report compares days.
`letter_follow_up` assigns each letter to a single decision instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import (
    flag,
    is_decided,
    is_letter_in_earlier_month,
    is_wrong_language,
    language_check_result,
)
from limitwatch.functions.dates import month_label
from limitwatch.operators.accounts import ACCOUNT, select_by_account
from limitwatch.operators.skew import join_by_account
from limitwatch.sources.tables import read_tables

LETTER_TABLES = ("base", "decision", "letter")
DECISION_COLUMNS = ("decision_status", "decision_date")
LETTER_COLUMNS = ("letter_trigger_date", "letter_code", "language")


def join_decided_offers_to_letters(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Inner join offers to decisions that have a status, then left join letters, by account."""
    return join_by_account(
        select_by_account(base),
        required=[select_by_account(decision.where(is_decided()), *DECISION_COLUMNS)],
        optional=[select_by_account(letter, *LETTER_COLUMNS)],
    )


def join_offers_to_letters(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Left join offers to decisions and letters by account, returning one row per combination."""
    event_tables = [
        select_by_account(decision, *DECISION_COLUMNS),
        select_by_account(letter, *LETTER_COLUMNS),
    ]
    return join_by_account(select_by_account(base), optional=event_tables)


def is_missing_by_month() -> Column:
    """Check whether the letter is absent, undated, or dated before the decision month."""
    return F.col("letter_trigger_date").isNull() | is_letter_in_earlier_month()


def early_letters(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Return the account for each decision-letter pair where the letter is from an earlier month.

    Includes all decision statuses and accounts without an offer.
    """
    pairs = join_by_account(
        select_by_account(decision, "decision_date"),
        required=[select_by_account(letter, "letter_trigger_date")],
    )
    early_pairs = pairs.where(is_letter_in_earlier_month())
    return early_pairs.select(F.col(ACCOUNT).alias("acct_decision_id"))


def run_early_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with a letter from an earlier month than their decision."""
    return early_letters(*read_tables(spark, data_dir, "decision", "letter"))


def _select_timely_or_missing_letters(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("letter_trigger_date").isNull() | ~is_letter_in_earlier_month()
    ).select(
        ACCOUNT,
        "decision_status",
        "letter_code",
        month_label("decision_date").alias("des"),
        month_label("letter_trigger_date").alias("trig"),
    )


def letter_timing_decided(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Return decided offers whose letter is absent or dated in or after the decision month.

    This is a mailing log; use `missing_letter_flags` to find errors. `des` is the decision month
    and `trig` is the letter month. Rows with a letter date but no decision date cannot be compared
    and are excluded.
    """
    return _select_timely_or_missing_letters(
        join_decided_offers_to_letters(base, decision, letter)
    )


def run_letter_timing_decided(spark: SparkSession, data_dir: str) -> DataFrame:
    """List decision and letter months for decided offers, including those without a letter."""
    return letter_timing_decided(*read_tables(spark, data_dir, *LETTER_TABLES))


def letter_timing_all(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Return the `letter_timing_decided` rows plus offers that have no decision status."""
    return _select_timely_or_missing_letters(
        join_offers_to_letters(base, decision, letter)
    )


def run_letter_timing_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List decision and letter months for all offers, including undecided ones."""
    return letter_timing_all(*read_tables(spark, data_dir, *LETTER_TABLES))


def missing_letter_flags(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Flag decided offers, one row per letter: '1' if `is_missing_by_month` is true, else null."""
    return join_decided_offers_to_letters(base, decision, letter).select(
        F.col(ACCOUNT).alias("acc"),
        flag(is_missing_by_month(), otherwise=None).alias("missing_letter_flag"),
    )


def run_missing_letter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all decided offers, flagging letters that are absent, undated or from a prior month."""
    return missing_letter_flags(*read_tables(spark, data_dir, *LETTER_TABLES))


def wrong_language_letters(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Return letters with a wrong-language template for accounts with an offer and a decision.

    Uses exact string matching; `templates.hidden_wrong_letters` handles nonstandard spellings.
    """
    joined = join_by_account(
        select_by_account(letter.where(is_wrong_language()), *LETTER_COLUMNS),
        required=[
            select_by_account(decision.where(is_decided()), *DECISION_COLUMNS),
            select_by_account(base),
        ],
    )
    return joined.select(
        ACCOUNT,
        *DECISION_COLUMNS,
        *LETTER_COLUMNS,
        language_check_result().alias("check_language"),
    )


def run_wrong_language_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List letters to decided accounts that were written in the wrong language."""
    return wrong_language_letters(*read_tables(spark, data_dir, *LETTER_TABLES))


def wrong_letter_flags(
    base: DataFrame, decision: DataFrame, letter: DataFrame
) -> DataFrame:
    """Flag decided offers, one row per letter: '1' if the language is wrong, else '0'."""
    return join_decided_offers_to_letters(base, decision, letter).select(
        F.col(ACCOUNT).alias("acc"),
        flag(is_wrong_language()).alias("wrong_letter_flag"),
    )


def run_wrong_letter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all decided offers, flagging letters in the wrong language."""
    return wrong_letter_flags(*read_tables(spark, data_dir, *LETTER_TABLES))


def letter_lag_days(decision: DataFrame, letter: DataFrame) -> DataFrame:
    """Left join decisions to letters and compute `n_days`, positive when the letter came first."""
    pairs = join_by_account(
        select_by_account(decision, "decision_date"),
        optional=[select_by_account(letter, "letter_trigger_date")],
    )
    n_days = F.datediff("decision_date", "letter_trigger_date")
    return pairs.select(
        F.col(ACCOUNT).alias("acct_decision_id"),
        "decision_date",
        "letter_trigger_date",
        n_days.alias("n_days"),
        (n_days > 0).alias("early_by_day"),
        is_letter_in_earlier_month().alias("early_by_month"),
    )


def run_letter_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days from letter to decision, showing where the day and month rules disagree."""
    return letter_lag_days(*read_tables(spark, data_dir, "decision", "letter"))

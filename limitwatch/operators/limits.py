"""Check that each approved account's new limit equals its old limit plus the offer amount.

These reports keep every combination of an account's offer, decision and change rows, so duplicates
fan out in the joins. A one-cent difference is a mismatch; a null amount is not. Dates are ignored,
so a wrong limit is listed even after it was corrected. See `limit_errors` for cases not covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import flag, is_approved, is_wrong_limit, target_limit
from limitwatch.operators.accounts import ACCOUNT, select_by_account, offer_columns
from limitwatch.operators.skew import join_by_account
from limitwatch.sources.tables import read_tables

LIMIT_TABLES = ("base", "decision", "change_record")


def limit_mismatches(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return approved accounts' limit mismatches with the full offer row, target and new limit."""
    offer_cols = offer_columns(
        base, beside=("credit_limit_after", "should_up_to", "set_limit")
    )
    changes = select_by_account(change_record, "credit_limit_after")
    joined = join_by_account(
        base, required=[changes, select_by_account(decision.where(is_approved()))]
    )
    return joined.where(is_wrong_limit()).select(
        *offer_cols,
        target_limit().alias("should_up_to"),
        F.col("credit_limit_after").alias("set_limit"),
    )


def run_limit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List approved accounts that got a wrong limit, with all details of their offer."""
    return limit_mismatches(*read_tables(spark, data_dir, *LIMIT_TABLES))


def signed_errors(mismatches: DataFrame) -> DataFrame:
    """Return the `limit_mismatches` amounts and their signed error; positive means set too low."""
    return mismatches.select(
        ACCOUNT,
        "credit_limit",
        "offer_amount",
        F.lit(codes.APPROVED).alias("decision_status"),
        F.col("set_limit").alias("credit_limit_after"),
        (F.col("should_up_to") - F.col("set_limit")).alias("mismatch"),
    )


def limit_mismatch_amounts(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return approved accounts' limit mismatches in the `signed_errors` output schema."""
    offers = select_by_account(base, "credit_limit", "offer_amount")
    return signed_errors(limit_mismatches(offers, decision, change_record))


def run_limit_mismatch_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the size and direction of each limit error."""
    return limit_mismatch_amounts(*read_tables(spark, data_dir, *LIMIT_TABLES))


def limit_flags(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Flag approved offers, one row per change: `mismatch_flag` is '1' if wrong, else null."""
    joined = join_by_account(
        select_by_account(base, "credit_limit", "offer_amount"),
        required=[select_by_account(decision.where(is_approved()))],
        optional=[select_by_account(change_record, "credit_limit_after")],
    )
    return joined.select(
        F.col(ACCOUNT).alias("acc"),
        flag(is_wrong_limit(), otherwise=None).alias("mismatch_flag"),
    )


def run_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all approved offers, flagging those with a limit mismatch."""
    return limit_flags(*read_tables(spark, data_dir, *LIMIT_TABLES))


def decided_limit_changes(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Left join decisions to limit changes, then left join offers to the result, by account.

    An offer without a decision row produces a single row, even if its limit was changed.
    """
    decision_changes = join_by_account(
        select_by_account(decision, "acct_decision_id", "decision_status"),
        optional=[select_by_account(change_record, "credit_limit_after")],
    )
    offers = select_by_account(base, target_limit().alias("should_up_to"))
    return join_by_account(offers, optional=[decision_changes])


def run_decided_limit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each offer through its decisions to its limit changes."""
    return decided_limit_changes(*read_tables(spark, data_dir, *LIMIT_TABLES))

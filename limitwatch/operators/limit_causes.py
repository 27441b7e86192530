"""Analyze the causes and timing of limit errors to identify underlying process problems.

A case is a distinct limit change on an approved account, compared with the account's latest offer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import is_wrong_limit, limit_error, target_limit
from limitwatch.operators.accounts import (
    ACCOUNT,
    approved_accounts,
    latest_offers,
    select_non_null_accounts,
)
from limitwatch.operators.limits import LIMIT_TABLES
from limitwatch.operators.skew import join_by_account
from limitwatch.operators.spikes import mark_spikes
from limitwatch.sources.tables import read_tables


def _comparable_limit_changes(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    changes = select_non_null_accounts(
        change_record, "credit_limit_after", "change_date"
    ).distinct()
    offers = latest_offers(base)
    approved = approved_accounts(decision)
    cases = join_by_account(changes, summaries=[offers], among=approved)
    return cases.where(limit_error().isNotNull())


def _likely_cause() -> Column:
    """Return the first common data entry error that explains the new limit."""
    new_limit = F.col("credit_limit_after")
    offer_amount = F.col("offer_amount")
    return (
        F.when(new_limit == F.col("credit_limit"), "not_raised")
        .when(new_limit == target_limit() + offer_amount, "raised_twice")
        .when(new_limit == offer_amount, "offer_only")
        .when(new_limit == target_limit() * 10, "tenfold")
        .when(F.abs(limit_error()) < 1, "cents")
        .otherwise("other")
    )


def limit_error_causes(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Compute case and account counts, date range and total absolute error per likely cause."""
    mismatches = _comparable_limit_changes(base, decision, change_record).where(
        is_wrong_limit()
    )
    return mismatches.groupBy(_likely_cause().alias("cause")).agg(
        F.count("*").alias("cases"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        F.min("change_date").alias("first_date"),
        F.max("change_date").alias("last_date"),
        F.sum(F.abs(limit_error())).cast("decimal(28,2)").alias("amount_at_stake"),
    )


def run_limit_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group limit errors by likely cause, such as an increase applied twice."""
    return limit_error_causes(*read_tables(spark, data_dir, *LIMIT_TABLES))


def wrong_limit_spike_days(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Compare each change date's limit error rate with that of the preceding four weeks."""
    daily_counts = (
        _comparable_limit_changes(
            base, decision, change_record.where(F.col("change_date").isNotNull())
        )
        .groupBy("change_date")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_wrong_limit()).alias("wrong_limits"),
        )
    )
    return mark_spikes(
        daily_counts, "change_date", cases="cases", faults="wrong_limits"
    )


def run_wrong_limit_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an unusually high limit error rate."""
    return wrong_limit_spike_days(*read_tables(spark, data_dir, *LIMIT_TABLES))

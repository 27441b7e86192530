"""Approval and decline rates, and conflicting decisions.

The rate reports use different definitions and diverge when an account has multiple decisions:

    report                   numerator           denominator
    decision_rates           distinct accounts   decision rows
    approval_decline_rates   decision rows       decision rows
    decision_rates_of_base   distinct accounts   offers
    decision_coverage        distinct accounts   offered accounts in the same group

Rates are unrounded fractions, and null where the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import is_approved, is_declined
from limitwatch.functions.dates import month_label, truncate_to_month
from limitwatch.operators.account_days import (
    DAY,
    aggregate_account_days,
    select_dated_events,
    account_day_window,
)
from limitwatch.operators.accounts import ACCOUNT, select_non_null_accounts
from limitwatch.operators.response import campaign_population
from limitwatch.sources.tables import read_table, read_tables

RISK_BAND_WIDTH = 50


def accounts_per_status(decision: DataFrame) -> DataFrame:
    """Count distinct accounts per `status` as `number`; an account can have several statuses."""
    return decision.groupBy(F.col("decision_status").alias("status")).agg(
        F.count_distinct("acct_decision_id").alias("number")
    )


def _status_rates(decision: DataFrame, denominator: Column) -> DataFrame:
    rate = F.when(F.col("status").isNotNull(), F.try_divide("number", denominator))
    return accounts_per_status(decision).withColumn("rate", rate)


def decision_rates(decision: DataFrame) -> DataFrame:
    """Divide distinct accounts per status by the count of decision rows with a non-null account.

    Duplicate decisions make the rates sum to less than 1. The null status is counted, but its
    rate is null.
    """
    return _status_rates(decision, decision.agg(F.count("acct_decision_id")).scalar())


def run_decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with each decision status, as a share of all decisions."""
    return decision_rates(read_table(spark, data_dir, "decision"))


def approval_decline_rates(decision: DataFrame) -> DataFrame:
    """Return one row of approval and decline rates, relative to rows with a non-null account."""
    decision_count = F.count("acct_decision_id")
    return decision.agg(
        F.try_divide(F.count_if(is_approved()), decision_count).alias("approval_rate"),
        F.try_divide(F.count_if(is_declined()), decision_count).alias("decline_rate"),
    )


def run_approval_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign's overall approval and decline rates."""
    return approval_decline_rates(read_table(spark, data_dir, "decision"))


def decision_rates_of_base(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Divide distinct accounts per status, offered or not, by the number of offers."""
    return _status_rates(decision, campaign_population(base).scalar())


def run_decision_rates_of_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with each decision status, as a share of all offers."""
    return decision_rates_of_base(*read_tables(spark, data_dir, "base", "decision"))


def status_coverage(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Count distinct offered accounts per status, and how many of them have a decision row.

    The null status also includes offered accounts with no decision. Both sides are deduplicated
    first to avoid join fan-out.
    """
    statuses = select_non_null_accounts(
        decision, "decision_status", F.lit(True).alias("found")
    ).distinct()
    return (
        base.select(ACCOUNT)
        .distinct()
        .join(statuses, ACCOUNT, "left")
        .groupBy("decision_status")
        .agg(F.count("found").alias("n_decided"), F.count(ACCOUNT).alias("n_offered"))
    )


def decision_coverage(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Return `status_coverage` as a rate. Only the null status can have a rate below 1."""
    return status_coverage(base, decision).select(
        "decision_status",
        F.col("n_decided").alias("number"),
        F.try_divide("n_decided", "n_offered").alias("rate"),
    )


def run_decision_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offered accounts by decision status and show how many have a decision row."""
    return decision_coverage(*read_tables(spark, data_dir, "base", "decision"))


def approval_rate_cube(base: DataFrame, decision: DataFrame) -> DataFrame:
    """Compute rates by segment, risk band and decision month, with all subtotals.

    Every offer-decision pair of an account is counted, by multiplying pre-aggregated counts rather
    than materializing the pairs. `rolled_up` is the grouping ID bitmask of the omitted dimensions:
    4 for segment, 2 for risk band and 1 for month.
    """
    score = F.col("risk_score").cast("long")
    risk_band = (score - F.pmod(score, F.lit(RISK_BAND_WIDTH))).alias("risk_band")
    offer_counts = (
        select_non_null_accounts(base, "segment", risk_band)
        .groupBy(ACCOUNT, "segment", "risk_band")
        .count()
    )
    decision_counts = (
        select_non_null_accounts(
            decision,
            "decision_status",
            truncate_to_month("decision_date").alias("month"),
        )
        .groupBy(ACCOUNT, "month")
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(is_approved()).alias("approvals"),
            F.count_if(is_declined()).alias("declines"),
        )
    )
    # Most accounts fall in a single cube cell, so their counts are additive. Only accounts that
    # span cells keep their key, for a distinct count in each subtotal.
    dimensions = ["segment", "risk_band", "month"]
    in_multiple_cells = F.count("*").over(Window.partitionBy(ACCOUNT)) > 1
    cells = (
        offer_counts.join(decision_counts, ACCOUNT)
        .withColumn("shared_account", F.when(in_multiple_cells, F.col(ACCOUNT)))
        .groupBy(*dimensions, "shared_account")
        .agg(
            F.count_if(F.col("shared_account").isNull()).alias("own_accounts"),
            *(
                F.sum(F.col(name) * F.col("count")).alias(name)
                for name in ("decisions", "approvals", "declines")
            ),
        )
    )
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("decisions").alias("decisions"),
        (F.sum("own_accounts") + F.count_distinct("shared_account")).alias("accounts"),
        (F.sum("approvals") / F.sum("decisions")).alias("approval_rate"),
        (F.sum("declines") / F.sum("decisions")).alias("decline_rate"),
    )
    return cube.select(
        "rolled_up",
        "segment",
        "risk_band",
        month_label("month").alias("decision_month"),
        "decisions",
        "accounts",
        "approval_rate",
        "decline_rate",
    )


def run_approval_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break approval and decline rates down by segment, risk band and month, with subtotals."""
    return approval_rate_cube(*read_tables(spark, data_dir, "base", "decision"))


def decision_reversals(decision: DataFrame) -> DataFrame:
    """Return the days on which an account's outcome differs from its previous one, or is 'BOTH'.

    Only dated approvals and declines are included. 'BOTH' marks a day with at least one of each.
    """
    daily_counts = aggregate_account_days(
        select_dated_events(
            decision.where(is_approved() | is_declined()),
            "decision_date",
            approvals=is_approved(),
            declines=is_declined(),
        )
    )
    outcome = (
        F.when(F.col("declines") == 0, codes.APPROVED)
        .when(F.col("approvals") == 0, codes.DECLINED)
        .otherwise("BOTH")
    )
    history = daily_counts.select(
        F.col(ACCOUNT).alias("acct_decision_id"),
        F.col(DAY).alias("decision_date"),
        outcome.alias("outcome"),
        F.lag(DAY).over(account_day_window()).alias("previous_date"),
        F.lag(outcome).over(account_day_window()).alias("previous_outcome"),
    )
    return history.where(
        (F.col("outcome") == "BOTH") | (F.col("outcome") != F.col("previous_outcome"))
    ).withColumn("days_between", F.datediff("decision_date", "previous_date"))


def run_decision_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions that were overturned later or contradicted on the same day."""
    return decision_reversals(read_table(spark, data_dir, "decision"))

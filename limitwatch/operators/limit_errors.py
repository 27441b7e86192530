"""Reports on missing and unapproved limit changes, financial exposure and error corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds, is_approved, is_decided, target_limit
from limitwatch.functions.dates import month_label, truncate_to_month
from limitwatch.operators.account_days import DAY, select_dated_events
from limitwatch.operators.accounts import (
    ACCOUNT,
    select_by_account,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.limits import LIMIT_TABLES
from limitwatch.operators.sequences import AccountSequence, Measure, RunningTotal, Total
from limitwatch.operators.skew import find_skewed_accounts, join_by_account
from limitwatch.sources.tables import read_tables

# Row types, used to break ties when sorting by amount: an offer sorts before an equal change.
_OFFER, _CHANGE, _APPROVAL = range(3)


def approvals_without_change(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return accounts with an offer and an approval but no limit change with a non-null amount.

    A later decline does not exclude an account. `should_up_to` is its highest target limit,
    and `blank_changes` counts its change rows with a null amount.
    """
    events = union_tables(
        select_non_null_accounts(
            base, F.lit(True).alias("offer"), target_limit().alias("target")
        ),
        select_non_null_accounts(
            decision.where(is_approved()),
            F.lit(True).alias("approval"),
            "decision_date",
        ),
        select_non_null_accounts(
            change_record, F.col("credit_limit_after").isNull().alias("blank")
        ),
    )
    is_change_missing = (
        F.bool_or("offer") & F.bool_or("approval") & (F.count_if(~F.col("blank")) == 0)
    )
    account_summary = events.groupBy(ACCOUNT).agg(
        F.min("decision_date").alias("first_approval_date"),
        F.max("target").alias("should_up_to"),
        F.count_if("blank").alias("blank_changes"),
        is_change_missing.alias("is_owed"),
    )
    return account_summary.where("is_owed").drop("is_owed")


def run_approvals_without_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """List approved accounts whose new limit was never recorded; the limit check misses them."""
    return approvals_without_change(*read_tables(spark, data_dir, *LIMIT_TABLES))


def unapproved_limit_changes(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return unapproved change rows, with the reason and whether the account had an offer.

    The reason is the first match among 'no_account', 'no_decision', 'not_approved' and
    'before_approval'. A change on the day of the first approval counts as approved.
    """
    approval_date = F.when(is_approved(), F.col("decision_date")).alias("approval_date")
    history = union_tables(
        select_non_null_accounts(base, F.lit(True).alias("offered")),
        select_non_null_accounts(
            decision.where(is_decided()), is_approved().alias("approved"), approval_date
        ),
    )
    account_summary = history.groupBy(ACCOUNT).agg(
        F.bool_or("offered").alias("offered"),
        F.bool_or("approved").alias("approved"),
        F.min("approval_date").alias("approval_date"),
    )
    reason = (
        F.when(F.col(ACCOUNT).isNull(), "no_account")
        .when(F.col("approved").isNull(), "no_decision")
        .when(~F.col("approved"), "not_approved")
        .when(F.col("change_date") < F.col("approval_date"), "before_approval")
    )
    changes = select_by_account(change_record, "credit_limit_after", "change_date")
    return (
        join_by_account(changes, summaries=[account_summary])
        .select(
            F.col(ACCOUNT).alias("account_number"),
            "credit_limit_after",
            "change_date",
            reason.alias("reason"),
            holds(F.col("offered")).alias("offered"),
        )
        .where(F.col("reason").isNotNull())
    )


def run_unapproved_limit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List limit changes made without an approval or before the first approval."""
    return unapproved_limit_changes(*read_tables(spark, data_dir, *LIMIT_TABLES))


def _offer_value_or_zero(value: Column | int) -> Column:
    return F.when(F.col("kind") == _OFFER, value).otherwise(0)


def _rank_changes_against_targets(
    base: DataFrame, decision: DataFrame, changes: DataFrame, **measures: Measure
) -> DataFrame:
    """Rank each approved account's distinct `changes` against its target limits.

    Distinct offers and changes are unioned and sorted by `amount` (the target or the new limit)
    to avoid a many-to-many join. Each change gets `offers` (the account's offer count, never 0),
    `exactly` (the number of offers it matches exactly) and `measures` computed in that order.
    """
    offers = select_non_null_accounts(
        base, target_limit().alias("amount"), "credit_limit"
    )
    approvals = select_non_null_accounts(
        decision.where(is_approved()), F.lit(0).alias("amount")
    )
    changes = changes.withColumnRenamed("credit_limit_after", "amount")
    events = union_tables(
        offers.withColumn("kind", F.lit(_OFFER)),
        changes.withColumn("kind", F.lit(_CHANGE)),
        approvals.withColumn("kind", F.lit(_APPROVAL)),
    ).where(F.col("amount").isNotNull())
    amount_bucket = F.floor(F.col("amount") / 100)
    kind = F.col("kind")
    sequence = AccountSequence(
        ["amount", "kind"], amount_bucket, find_skewed_accounts(events)
    )
    with_counts = sequence.add(
        events.distinct(),
        approvals=Total((kind == _APPROVAL).cast("int")),
        offers=Total(_offer_value_or_zero(1)),
    )
    eligible = with_counts.where((F.col("approvals") > 0) & (F.col("offers") > 0))
    exact_match_count = F.sum(_offer_value_or_zero(1)).over(
        Window.partitionBy(ACCOUNT, "amount")
    )
    return (
        sequence.add(eligible, **measures)
        .withColumn("exactly", exact_match_count)
        .where(kind == _CHANGE)
    )


def limit_error_exposure(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Sum the credit granted, and the shortfall and excess against target, per change month.

    A case is a distinct offer-change pair for an approved account, with all three amounts
    non-null. Sums are exact to the cent; undated changes are grouped in a separate row.
    """
    new_limit = F.col("amount")
    offer_count = F.col("offers")
    met_count = F.col("met")
    changes = _rank_changes_against_targets(
        base,
        decision,
        select_non_null_accounts(change_record, "credit_limit_after", "change_date"),
        old_limits=Total(_offer_value_or_zero(F.col("credit_limit"))),
        targets=Total(_offer_value_or_zero(F.col("amount"))),
        # Count the offers whose target is at or below the new limit.
        met=RunningTotal(_offer_value_or_zero(1)),
        met_targets=RunningTotal(_offer_value_or_zero(F.col("amount"))),
    )
    amount_exprs = {
        "granted": new_limit * offer_count - F.col("old_limits"),
        "shortfall": F.col("targets")
        - F.col("met_targets")
        - new_limit * (offer_count - met_count),
        "excess": new_limit * met_count - F.col("met_targets"),
    }
    monthly_totals = changes.groupBy(
        truncate_to_month("change_date").alias("change_month")
    ).agg(
        F.sum(offer_count).alias("cases"),
        F.sum(offer_count - met_count).alias("too_low"),
        F.sum(met_count - F.col("exactly")).alias("too_high"),
        *(
            F.sum(expr).cast("decimal(28,2)").alias(name)
            for name, expr in amount_exprs.items()
        ),
    )
    return monthly_totals.withColumn("change_month", month_label("change_month"))


def run_limit_error_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the credit granted and the financial exposure from limit errors, by month."""
    return limit_error_exposure(*read_tables(spark, data_dir, *LIMIT_TABLES))


def largest_limit_errors(
    base: DataFrame,
    decision: DataFrame,
    change_record: DataFrame,
    per_segment: int = 20,
) -> DataFrame:
    """Return the approved accounts with the largest absolute limit error in each segment.

    An account's largest error is derived from its min and max targets and limits, which avoids a
    many-to-many join. Spark keeps only each task's top N rows before ranking a segment.
    """
    target_ranges = (
        select_non_null_accounts(base, "segment", target_limit().alias("target"))
        .groupBy(ACCOUNT, "segment")
        .agg(F.min("target").alias("low_target"), F.max("target").alias("high_target"))
    )
    limit_ranges = (
        union_tables(
            select_non_null_accounts(
                change_record, F.col("credit_limit_after").alias("limit")
            ),
            select_non_null_accounts(
                decision.where(is_approved()), F.lit(True).alias("approved")
            ),
        )
        .groupBy(ACCOUNT)
        .agg(
            F.min("limit").alias("low_limit"),
            F.max("limit").alias("high_limit"),
            F.bool_or("approved").alias("approved"),
        )
        .where("approved")
    )
    max_error = F.col("high_target") - F.col("low_limit")
    min_error = F.col("low_target") - F.col("high_limit")
    rank_window = Window.partitionBy("segment").orderBy(
        F.abs("mismatch").desc(), ACCOUNT
    )
    return (
        target_ranges.join(limit_ranges, ACCOUNT)
        .withColumn(
            "mismatch", F.when(max_error >= -min_error, max_error).otherwise(min_error)
        )
        .where(F.col("mismatch") != 0)
        .withColumn("error_rank", F.row_number().over(rank_window))
        .where(F.col("error_rank") <= per_segment)
        .select("segment", "error_rank", ACCOUNT, "mismatch")
    )


def run_largest_limit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 largest limit errors in each segment to prioritize corrections."""
    return largest_limit_errors(*read_tables(spark, data_dir, *LIMIT_TABLES))


def limit_error_corrections(
    base: DataFrame, decision: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return the correction date and current status of approved accounts that had a limit error.

    A dated change is correct if it equals any of the account's targets. The current limit comes
    from the latest change by date, with ties broken by latest load time, then highest amount.
    """
    changes = select_dated_events(
        change_record, "change_date", "credit_limit_after", "loaded_at"
    )
    daily_status = (
        _rank_changes_against_targets(base, decision, changes)
        .withColumn("wrong", F.col("exactly") == 0)
        .groupBy(ACCOUNT, DAY)
        .agg(
            F.bool_or(~F.col("wrong")).alias("right"),
            F.bool_or("wrong").alias("wrong"),
            F.max(F.struct("loaded_at", "amount", "wrong")).alias("last"),
        )
    )
    first_wrong_date = F.min(F.when(F.col("wrong"), F.col(DAY))).over(
        Window.partitionBy(ACCOUNT)
    )
    affected_accounts = (
        daily_status.withColumn("first_wrong_date", first_wrong_date)
        .where(F.col(DAY) >= F.col("first_wrong_date"))
        .groupBy(ACCOUNT, "first_wrong_date")
        .agg(
            F.min(F.when(F.col("right"), F.col(DAY))).alias("corrected_date"),
            F.max_by("last", DAY).alias("current"),
        )
    )
    return affected_accounts.select(
        ACCOUNT,
        "first_wrong_date",
        "corrected_date",
        F.datediff("corrected_date", "first_wrong_date").alias("days_to_correct"),
        F.col("current.amount").cast("decimal(12,2)").alias("current_limit"),
        F.col("current.wrong").alias("still_wrong"),
    )


def run_limit_error_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long limit errors took to correct, and which limits are still wrong."""
    return limit_error_corrections(*read_tables(spark, data_dir, *LIMIT_TABLES))

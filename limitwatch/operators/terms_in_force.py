"""Point-in-time audit of limit changes against the offer terms in effect on the change date.

The basic limit check compares a change with every offer for its account. It therefore accepts an
increase based on an offer that was already corrected or withdrawn, or had not been made yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import is_approved, target_limit
from limitwatch.functions.codes import DELETE, UPSERT
from limitwatch.operators.account_days import DAY, account_day_window
from limitwatch.operators.accounts import (
    ACCOUNT,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.sources.tables import read_tables


def _terms_on_change_days(
    base: DataFrame, base_update: DataFrame, decision: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each approved account's latest `offer` and `correction` as of each change date.

    All four tables are pre-aggregated to one row per account and day before the shuffle. Approvals
    and undated offers have a null day, so they sort first and apply from the start.
    """
    target = target_limit().alias("target")
    true_lit = F.lit(True)
    offer = F.struct("offer_date", "credit_limit", "offer_amount", target)
    correction = F.struct("updated_at", "update_id", "update_kind", target)
    events = union_tables(
        select_non_null_accounts(
            base, F.col("offer_date").alias(DAY), offer.alias("offer")
        ),
        select_non_null_accounts(
            base_update.where(F.col("update_kind").isin(UPSERT, DELETE)),
            F.col("updated_at").cast("date").alias(DAY),
            correction.alias("correction"),
        ),
        select_non_null_accounts(
            decision.where(is_approved()), true_lit.alias("approved")
        ),
        select_non_null_accounts(
            changes, F.col("change_date").alias(DAY), true_lit.alias("changed")
        ),
    )
    forward_fill_columns = ("offer", "correction", "approved")
    return (
        events.groupBy(ACCOUNT, DAY)
        .agg(*(F.max(name).alias(name) for name in (*forward_fill_columns, "changed")))
        .withColumns(
            {
                name: F.max(name).over(account_day_window())
                for name in forward_fill_columns
            }
        )
        .where(F.col("changed") & F.col("approved"))
        .withColumnsRenamed({ACCOUNT: "account_number", DAY: "change_date"})
    )


def audit_terms_in_force(
    base: DataFrame,
    base_update: DataFrame,
    decision: DataFrame,
    change_record: DataFrame,
) -> DataFrame:
    """Return approved accounts' complete change rows, with the expected limit and a verdict.

    Terms come from the latest correction as of the end of the change date, identified by
    `update_id`, falling back to the latest offer mailed by then. The verdict is the first match of
    'no_offer', 'withdrawn', 'unknown' (the terms lack an amount), 'right' and 'wrong'. Duplicate
    changes are preserved; duplicates in the other tables do not affect the result.
    """
    changes = change_record.select(
        "account_number", "change_date", "credit_limit_after"
    ).dropna()
    terms = _terms_on_change_days(base, base_update, decision, changes)
    is_uncorrected = F.col("correction").isNull()
    update_kind = F.col("correction.update_kind")
    expected_limit = F.when(is_uncorrected, F.col("offer.target")).when(
        update_kind == UPSERT, F.col("correction.target")
    )
    mismatch = expected_limit - F.col("credit_limit_after")
    verdict = (
        F.when(is_uncorrected & F.col("offer").isNull(), "no_offer")
        .when(update_kind == DELETE, "withdrawn")
        .when(mismatch.isNull(), "unknown")
        .when(mismatch == 0, "right")
        .otherwise("wrong")
    )
    # Inner join with one row per join key on the right, so Spark can split a skewed account-day.
    return changes.join(terms, ["account_number", "change_date"]).select(
        *changes.columns,
        "correction.update_id",
        expected_limit.alias("should_up_to"),
        mismatch.alias("mismatch"),
        verdict.alias("verdict"),
    )


def run_audit_terms_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each limit change against the offer terms in effect that day, including corrections."""
    tables = read_tables(
        spark, data_dir, "base", "base_update", "decision", "change_record"
    )
    return audit_terms_in_force(*tables)

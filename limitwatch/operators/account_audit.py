"""Account-level audit results, computed without materializing the monitoring report.

Whether any combination of an account's rows fails a check depends only on the min and max of
its amounts and dates. The four tables are therefore unioned and reduced in a single aggregation,
which needs no join and whose cost is unaffected by account skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import (
    holds,
    is_approved,
    is_decided,
    is_wrong_language,
    target_limit,
)
from limitwatch.operators.accounts import (
    ACCOUNT,
    select_by_account,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.monitoring import REPORT_TABLES
from limitwatch.operators.reissues import (
    resolve_current_account_numbers,
    remap_to_current_accounts,
)
from limitwatch.runtime import repartition_for_tasks, estimate_task_count
from limitwatch.sources.tables import read_tables

FAULTS = ("mismatch", "missing_letter", "wrong_letter")
_ROW_COUNT_COLUMNS = ("offers", "decisions", "letters", "changes")
# Greater than any epoch day, so no letter can satisfy a decision with this due date.
_MAX_INT_SENTINEL = 2**31 - 1

# Maps a `build_audit_entries` column name to an expression for its min or max.
MinMaxGetter = Callable[[str], Column]


def build_audit_entries(
    base: DataFrame,
    decision: DataFrame,
    letter: DataFrame,
    change_record: DataFrame,
    *extra_cols: Column,
) -> DataFrame:
    """Union the columns the checks need from all four tables, plus `extra_cols` from the logs."""
    offer_tag, decision_tag, letter_tag, change_tag = (
        F.lit(i).alias("source") for i in range(len(_ROW_COUNT_COLUMNS))
    )
    due_day = F.coalesce(
        F.when(is_decided(), F.unix_date("decision_date")), F.lit(_MAX_INT_SENTINEL)
    )
    sent_day = F.coalesce(F.unix_date("letter_trigger_date"), F.lit(-_MAX_INT_SENTINEL))
    outcome_cols = is_decided().alias("decided"), is_approved().alias("approved")
    return union_tables(
        select_by_account(
            base,
            offer_tag,
            F.lit(True).alias("offered"),
            target_limit().alias("target"),
        ),
        select_non_null_accounts(
            decision, decision_tag, due_day.alias("due"), *outcome_cols, *extra_cols
        ),
        select_non_null_accounts(
            letter,
            letter_tag,
            sent_day.alias("sent"),
            is_wrong_language().alias("wrong"),
            *extra_cols,
        ),
        select_non_null_accounts(
            change_record,
            change_tag,
            F.col("credit_limit_after").alias("limit"),
            *extra_cols,
        ),
    )


def _group_by_account(entries: DataFrame, tasks: int | None = None) -> GroupedData:
    """Group by account in bounded-size tasks, splitting hot keys for partial aggregation."""
    tasks = tasks or estimate_task_count(entries)
    return repartition_for_tasks(
        entries, tasks, ACCOUNT, F.spark_partition_id()
    ).groupBy(ACCOUNT)


def _row_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col("source") == i).alias(name)
        for i, name in enumerate(_ROW_COUNT_COLUMNS)
    ]


def build_fault_flags(
    get_min: MinMaxGetter = F.min, get_max: MinMaxGetter = F.max
) -> dict[str, Column]:
    """Flag each fault present in any of an account's report rows, using its min and max values."""
    any_limit_differs = (get_min("target") != get_max("limit")) | (
        get_max("target") != get_min("limit")
    )
    return {
        "mismatch": holds(get_max("approved") & any_limit_differs),
        "missing_letter": ~holds(get_min("sent") >= get_max("due")),
        "wrong_letter": holds(get_max("wrong")),
    }


def is_never_notified(
    get_min: MinMaxGetter = F.min, get_max: MinMaxGetter = F.max
) -> Column:
    """Check whether all of an account's report rows lack a letter, using its min and max values."""
    return ~holds(get_max("sent") >= get_min("due"))


def account_audit_summary(
    base: DataFrame,
    decision: DataFrame,
    letter: DataFrame,
    change_record: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Return per-table row counts and fault flags for each offered account.

    `never_notified` means that all of its report rows lack a letter, not just some. Pass `tasks`,
    from `estimate_task_count`, to avoid counting tables that are expensive to compute.
    """
    entries = build_audit_entries(base, decision, letter, change_record)
    return (
        _group_by_account(entries.where(F.col(ACCOUNT).isNotNull()), tasks)
        .agg(
            *_row_count_aggs(),
            *(
                flag.alias(f"any_{fault}")
                for fault, flag in build_fault_flags().items()
            ),
            is_never_notified().alias("never_notified"),
        )
        .where(F.col("offers") > 0)
    )


def run_account_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit with one row per offered account."""
    return account_audit_summary(*read_tables(spark, data_dir, *REPORT_TABLES))


def audit_across_reissues(account_reissue: DataFrame, *tables: DataFrame) -> DataFrame:
    """Run `account_audit_summary` after remapping the four tables to current account numbers.

    The offer list keeps the original account number while the logs use the reissued one. Without
    remapping, the audit reports sent letters as missing and fails to detect wrong limits.
    """
    mapping = resolve_current_account_numbers(account_reissue)
    remapped_tables = (remap_to_current_accounts(table, mapping) for table in tables)
    return account_audit_summary(*remapped_tables, tasks=estimate_task_count(*tables))


def run_audit_across_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit per cardholder, resolving reissued account numbers."""
    return audit_across_reissues(
        *read_tables(spark, data_dir, "account_reissue", *REPORT_TABLES)
    )


def flag_changes_since_cutoff(
    base: DataFrame,
    decision: DataFrame,
    letter: DataFrame,
    change_record: DataFrame,
    cutoff: str,
) -> DataFrame:
    """Return the faults 'raised' or 'cleared' for each offered account since an earlier report.

    The earlier report covers log rows loaded before `cutoff`, an ISO date or timestamp. Both
    snapshots are computed in a single pass over the tables.
    """
    loaded_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    entries = build_audit_entries(
        base, decision, letter, change_record, loaded_before_cutoff.alias("earlier")
    )

    def value_as_of_cutoff(name: str) -> Column:
        return F.when(F.col("offered") | F.col("earlier"), F.col(name))

    previous_flags = build_fault_flags(
        lambda name: F.min(value_as_of_cutoff(name)),
        lambda name: F.max(value_as_of_cutoff(name)),
    )
    current_flags = build_fault_flags()
    direction_cols = [
        F.when(current_flags[fault] > previous_flags[fault], "raised")
        .when(current_flags[fault] < previous_flags[fault], "cleared")
        .alias(fault)
        for fault in FAULTS
    ]
    return (
        _group_by_account(entries.where(F.col(ACCOUNT).isNotNull()))
        .agg(*_row_count_aggs(), *direction_cols)
        .where(F.col("offers") > 0)
        .unpivot(ACCOUNT, list(FAULTS), "fault", "direction")
        .where(F.col("direction").isNotNull())
    )


def run_flag_changes_since_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """List the accounts whose fault flags changed since an earlier monitoring report."""
    return flag_changes_since_cutoff(
        *read_tables(spark, data_dir, *REPORT_TABLES), cutoff
    )


def report_fanout(
    base: DataFrame, decision: DataFrame, letter: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Count accounts and their report rows for each combination of per-table row counts.

    A null join key never matches, so each offer with a null account counts as a separate account.
    """
    entries = build_audit_entries(base, decision, letter, change_record)
    row_counts = (
        _group_by_account(entries).agg(*_row_count_aggs()).where(F.col("offers") > 0)
    )
    is_null_account = F.col(ACCOUNT).isNull()
    offer_count = F.col("offers")
    row_counts = row_counts.withColumns(
        {
            "accounts": F.when(is_null_account, offer_count).otherwise(1),
            "offers": F.when(is_null_account, 1).otherwise(offer_count),
        }
    )
    report_rows = F.col("accounts")
    for name in _ROW_COUNT_COLUMNS:
        report_rows = report_rows * F.greatest(name, F.lit(1))
    account_counts = row_counts.groupBy(*_ROW_COUNT_COLUMNS).agg(
        F.sum("accounts").alias("accounts")
    )
    return account_counts.withColumn("report_rows", report_rows)


def run_report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the monitoring report's row count and show the join fan-out from duplicate keys."""
    return report_fanout(*read_tables(spark, data_dir, *REPORT_TABLES))

"""Backfill audit metrics as of the end of each load date.

An account's findings change only on days when one of its rows is loaded, so daily deltas are summed
cumulatively instead of building a report per day. One pass over the tables covers any date range.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.functions.checks import holds
from limitwatch.operators.account_audit import (
    build_fault_flags,
    build_audit_entries,
    is_never_notified,
)
from limitwatch.operators.account_days import DAY, account_day_window
from limitwatch.operators.accounts import ACCOUNT, union_tables
from limitwatch.operators.monitoring import REPORT_TABLES
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_tables


def _findings_by_day(entries: DataFrame) -> DataFrame:
    """Return a 0/1 flag per finding for each account, as of each day on which it has an entry."""
    min_max_aggs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in entries.drop(ACCOUNT, DAY).columns
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    ]

    def running_min(name: str) -> Column:
        return F.min(f"least_{name}").over(account_day_window())

    def running_max(name: str) -> Column:
        return F.max(f"greatest_{name}").over(account_day_window())

    findings = {
        "decided": running_max("decided"),
        "approved": running_max("approved"),
        **{
            f"{fault}_accounts": condition
            for fault, condition in build_fault_flags(running_min, running_max).items()
        },
        "unnotified_accounts": running_max("decided")
        & is_never_notified(running_min, running_max),
    }
    flag_columns = [
        holds(running_max("offered") & condition).cast("int").alias(name)
        for name, condition in findings.items()
    ]
    account_days = (
        entries.where(F.col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT, DAY)
        .agg(*min_max_aggs)
    )
    return account_days.select(ACCOUNT, DAY, *flag_columns)


def audit_history(
    base: DataFrame,
    *logs: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Count accounts per finding for each decision, letter or change load date in the range.

    Each date uses all of `base` plus the rows of these three logs loaded by the end of that day.
    Faults match those in the monitoring report. `unnotified_accounts` counts decided accounts with
    no timely letter for any of their decisions. Duplicate rows do not affect the result.
    """
    if last_day < date.max:
        cutoff = F.lit((last_day + timedelta(1)).isoformat()).cast("timestamp_ntz")
        logs = [log.where(F.col("loaded_at") < cutoff) for log in logs]
    # Offers and rows loaded before the range have a null day and sort first as the initial state.
    load_date = F.col("loaded_at").cast("date")
    day = F.when(load_date >= first_day.isoformat(), load_date).alias(DAY)
    findings = _findings_by_day(build_audit_entries(base, *logs, day))
    metric_names = findings.drop(ACCOUNT, DAY).columns
    deltas = [
        (F.col(name) - F.lag(name, 1, 0).over(account_day_window())).alias(name)
        for name in metric_names
    ]
    cumulative_window = Window.orderBy(DAY)
    return (
        union_tables(findings.select(DAY, *deltas), *(log.select(day) for log in logs))
        .groupBy(DAY)
        .agg(*(total(name).alias(name) for name in metric_names))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_names}
        )
        .where(F.col(DAY).isNotNull())
        .withColumnRenamed(DAY, "as_of_date")
    )


def run_backfill_audit_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str = date.min.isoformat(),
    last_day: str = date.max.isoformat(),
) -> DataFrame:
    """Backfill the audit metrics for each load date, to track whether faults accumulate.

    Dates from `first_day` to `last_day` are recomputed from the current logs, which picks up
    late-arriving rows. Stored dates outside that range are unchanged. All dates are committed
    atomically, so an interrupted run changes nothing.
    """
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if start_date > end_date:
        raise ValueError(f"first_day {start_date} is after last_day {end_date}")
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    daily_metrics = audit_history(*tables, first_day=start_date, last_day=end_date)
    history = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'history')}/audit_history"
    )
    if history.exists:
        in_backfill_range = F.col("as_of_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
        daily_metrics = daily_metrics.unionByName(
            history.read().where(~in_backfill_range)
        )
    history.replace(daily_metrics.repartition(1).sortWithinPartitions("as_of_date"))
    return history.read()

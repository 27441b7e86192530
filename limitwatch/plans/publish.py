"""Publish the monitoring report, partitioned by decision month."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.dates import NULL_MONTH_PARTITION, month_partition
from limitwatch.operators.account_audit import FAULTS
from limitwatch.operators.accounts import ACCOUNT, distinct_accounts
from limitwatch.operators.monitoring import REPORT_TABLES, monitoring_report
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.published import PublishedTable
from limitwatch.sources.tables import read_tables


def published_report(spark: SparkSession, out_dir: str) -> PublishedTable:
    """Open the published table. Rows without a decision date are in the 'none' partition."""
    return PublishedTable(spark, out_dir, "published_report", "decision_month")


def _is_decided_in(month: str) -> Column:
    month_start = F.lit(date.fromisoformat(f"{month}-01"))
    decision_date = F.col("decision_date")
    return (decision_date >= month_start) & (
        decision_date < F.add_months(month_start, 1)
    )


def build_report_for_months(
    tables: Sequence[DataFrame], months: Collection[str] | None, scratch: ScratchSpace
) -> DataFrame:
    """Build a report covering the given months, filtering the `REPORT_TABLES` where possible.

    Calendar months need only their own decisions and the related rows for those accounts. The
    'none' partition contains every undecided offer, so it requires the full input.
    """
    if months is None or NULL_MONTH_PARTITION in months:
        return monitoring_report(*tables)
    base, decision, *other_tables = tables
    decision = decision.where(
        reduce(operator.or_, map(_is_decided_in, months), F.lit(False))
    )
    return monitoring_report(
        base, decision, *other_tables, among=scratch.table(distinct_accounts(decision))
    )


def publish_report(
    tables: Sequence[DataFrame], out_dir: str, months: Collection[str] | None = None
) -> None:
    """Publish the full report, or overwrite only the given month partitions (`yyyy-MM` or 'none').

    Each task writes its own rows for each month. Repartitioning by month first would cause skew:
    half of all offers are never decided, so one task would receive half of the report.
    """
    spark = tables[0].sparkSession
    with ScratchSpace(spark, "publish") as scratch:
        report = build_report_for_months(tables, months, scratch)
        output_df = report.withColumn(
            "decision_month", month_partition("decision_date")
        )
        published_report(spark, out_dir).replace(output_df, only=months)


def monthly_flag_totals(published: DataFrame) -> DataFrame:
    """Count report rows, distinct accounts and rows with each flag set, per decision month."""
    return published.groupBy("decision_month").agg(
        F.count("*").alias("report_rows"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        *(
            F.count_if(F.col(f"{fault}_flag") == "1").alias(f"{fault}_rows")
            for fault in FAULTS
        ),
    )


def run_publish_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: list[str] | None = None,
) -> DataFrame:
    """Write the monitoring report partitioned by decision month and return monthly flag totals."""
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    out_dir = resolve_output_dir(spark, out_dir, "publish")
    publish_report(tables, out_dir, months)
    return monthly_flag_totals(published_report(spark, out_dir).read())

"""Incrementally refresh the monitoring report by recomputing only accounts with new log rows.

The offer list is assumed to be static. Each log has a watermark: a load timestamp and the daily
counts of rows processed up to that timestamp. A late-arriving row at or before the watermark is
detected because it changes one of these counts. Each stored row records the number of the refresh
that computed it, with 0 for the initial build.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.operators.accounts import (
    ACCOUNT,
    distinct_accounts,
    select_by_account,
    union_tables,
)
from limitwatch.operators.monitoring import REPORT_TABLES, monitoring_report
from limitwatch.operators.skew import join_by_account
from limitwatch.runtime import ScratchSpace, resolve_output_dir, map_concurrently
from limitwatch.sources.store import MergedTable
from limitwatch.sources.tables import read_tables


def _latest_refresh_rows(layers: DataFrame) -> DataFrame:
    refresh_no = F.col("refresh_no")
    latest_refresh = (
        layers.where(refresh_no > 0)
        .groupBy(ACCOUNT)
        .agg(F.max(refresh_no).alias("_newest"))
    )
    joined = join_by_account(layers, summaries=[latest_refresh])
    return joined.where(refresh_no == F.coalesce("_newest", F.lit(0))).to(layers.schema)


def current_report(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the stored report. Its progress metadata holds the watermarks of the three logs."""
    return MergedTable(spark, f"{out_dir}/current_report", _latest_refresh_rows)


class _Watermark(NamedTuple):
    time: str
    rows_by_period: dict[str, int]


def _timestamp_literal(timestamp: str) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")


def _load_period(timestamp: str) -> Column:
    """Bucket rows by load date. Rows exactly at `timestamp` get their own bucket; later, null."""
    loaded_at = F.col("loaded_at")
    load_date = loaded_at.cast("date").cast("string")
    return F.when(loaded_at < _timestamp_literal(timestamp), load_date).when(
        loaded_at == _timestamp_literal(timestamp), "at the mark"
    )


def _compute_watermark(log: DataFrame, timestamp: str) -> _Watermark:
    return _Watermark(
        timestamp,
        dict(
            log.groupBy(_load_period(timestamp).alias("period"))
            .count()
            .dropna()
            .collect()
        ),
    )


def _get_incremental_rows(
    log: DataFrame, watermark: _Watermark
) -> tuple[DataFrame, _Watermark]:
    """Return the rows after the watermark or in changed periods, and the log's new watermark."""
    changed_periods = dict(
        _compute_watermark(log, watermark.time).rows_by_period.items()
        - watermark.rows_by_period.items()
    )
    is_new = (F.col("loaded_at") > _timestamp_literal(watermark.time)) | _load_period(
        watermark.time
    ).isin(list(changed_periods))
    latest_timestamp = log.agg(
        F.greatest(F.max("loaded_at"), _timestamp_literal(watermark.time)).cast(
            "string"
        )
    ).first()[0]
    return select_by_account(log.where(is_new)), _compute_watermark(
        log, latest_timestamp
    )


def build_report(
    table: MergedTable, base: DataFrame, *logs: DataFrame, cutoff: str
) -> None:
    """Build and store the report from the decisions, letters and changes loaded before `cutoff`."""
    logs = [log.where(F.col("loaded_at") < _timestamp_literal(cutoff)) for log in logs]
    watermarks = map_concurrently(
        base.sparkSession, lambda log: _compute_watermark(log, cutoff), logs
    )
    report = monitoring_report(base, *logs).withColumn("refresh_no", F.lit(0))
    table.replace(report, refresh_no=0, marks=watermarks)


def refresh_report(table: MergedTable, base: DataFrame, *logs: DataFrame) -> None:
    """Upsert the report rows of accounts with newly loaded log rows, and advance the watermarks.

    Rows and watermarks are committed atomically: an interrupted refresh has no effect, and a
    repeated one is a no-op. A late-arriving row cannot be distinguished from other rows with the
    same load date, so their accounts are recomputed too.
    """
    spark = base.sparkSession
    logs_with_watermarks = zip(logs, map(_Watermark._make, table.progress["marks"]))
    incremental_dfs, watermarks = zip(
        *map_concurrently(
            spark, lambda pair: _get_incremental_rows(*pair), logs_with_watermarks
        )
    )
    with ScratchSpace(spark, "refresh") as scratch:
        # Materialize the accounts so Spark knows the table's size and can broadcast it if small.
        changed_accounts = scratch.table(
            distinct_accounts(union_tables(*incremental_dfs))
        )
        if changed_accounts.isEmpty():
            return
        refresh_no = table.progress["refresh_no"] + 1
        report = monitoring_report(base, *logs, among=changed_accounts)
        table.upsert(
            report.withColumn("refresh_no", F.lit(refresh_no)),
            refresh_no=refresh_no,
            marks=watermarks,
        )


def run_refresh_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-09-01",
) -> DataFrame:
    """Refresh the stored monitoring report, recomputing only accounts with new rows.

    If the report does not exist, it is first built as of `cutoff`. In the result, `refreshed`
    flags the rows recomputed since that initial build.
    """
    tables = read_tables(spark, data_dir, *REPORT_TABLES)
    table = current_report(spark, resolve_output_dir(spark, out_dir, "refresh"))
    if not table.exists:
        build_report(table, *tables, cutoff=cutoff)
    refresh_report(table, *tables)
    return (
        table.read().withColumn("refreshed", F.col("refresh_no") > 0).drop("refresh_no")
    )

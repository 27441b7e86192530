"""Approval and decline rates over a seven-day sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.functions.checks import is_approved, is_declined
from limitwatch.operators.response import DAYS_PER_WEEK
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.feeds import read_feed
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.streaming.sinks import start, result_table_path, idempotent_batch_writer


def _weekly_rates(daily_counts: DataFrame) -> DataFrame:
    week_starts = F.sequence(
        F.date_sub("decision_date", DAYS_PER_WEEK - 1), "decision_date"
    )
    return (
        daily_counts.withColumn("week_start", F.explode(week_starts))
        .groupBy("week_start")
        .agg(
            F.sum("decisions").alias("decisions"),
            F.try_divide(F.sum("approvals"), F.sum("decisions")).alias("approval_rate"),
            F.try_divide(F.sum("declines"), F.sum("decisions")).alias("decline_rate"),
        )
    )


def start_approval_rates(
    decisions: DataFrame, monitor_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks rates per seven-day window, as defined in `approval_decline_rates`.

    The state is three counts per calendar day. These daily counts, rather than individual
    decisions, are exploded into the seven windows that contain each day.
    """
    daily_counts = (
        decisions.where(F.col("decision_date").isNotNull())
        .groupBy("decision_date")
        .agg(
            F.count("acct_decision_id").alias("decisions"),
            F.count_if(is_approved()).alias("approvals"),
            F.count_if(is_declined()).alias("declines"),
        )
    )
    table = StoredTable(decisions.sparkSession, result_table_path(monitor_dir))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(_weekly_rates(batch_df), batch_id=batch_id)

    writer = idempotent_batch_writer(daily_counts, table, write_batch).outputMode(
        "complete"
    )
    return start(daily_counts.sparkSession, writer, monitor_dir, trigger_interval)


def read_approval_rates(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """Return the stored rates, one row per `week_start`."""
    return StoredTable(spark, result_table_path(monitor_dir)).read()


def run_stream_approval_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track approval and decline rates over a seven-day sliding window as decisions arrive."""
    monitor_dir = f"{resolve_output_dir(spark, out_dir, 'stream')}/weekly_rates"
    decisions = read_feed(
        spark, data_dir, "decision", list(TABLES["decision"].required), monitor_dir
    )
    start_approval_rates(decisions, monitor_dir).awaitTermination()
    return read_approval_rates(spark, monitor_dir)

"""Track each account's current stage from the four streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.functions.aggregates import latest_value_struct, total
from limitwatch.functions.checks import is_approved, is_decided
from limitwatch.operators.accounts import (
    ACCOUNT,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.feeds import read_feeds
from limitwatch.sources.store import MergedTable
from limitwatch.streaming.sinks import start, result_table_path, idempotent_batch_writer

_FEEDS = {
    "call_record": [ACCOUNT],
    "decision": ["acct_decision_id", "decision_status", "decision_date", "loaded_at"],
    "change_record": [
        "account_number",
        "credit_limit_after",
        "change_date",
        "loaded_at",
    ],
    "letter": ["account_number", "letter_code", "letter_trigger_date", "loaded_at"],
}
_LATEST_ENTRY_COLUMNS = ("decision", "change", "letter")


def _account_totals(entries: DataFrame) -> DataFrame:
    """Aggregate the call count and latest entries per account. Also merges partial aggregates."""
    latest_aggs = [F.max(name).alias(name) for name in _LATEST_ENTRY_COLUMNS]
    return entries.groupBy(ACCOUNT).agg(total("calls").alias("calls"), *latest_aggs)


def _open_status_table(spark: SparkSession, monitor_dir: str) -> MergedTable:
    return MergedTable(spark, result_table_path(monitor_dir), _account_totals)


def start_account_status(
    calls: DataFrame,
    decisions: DataFrame,
    changes: DataFrame,
    letters: DataFrame,
    monitor_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each account's call count and latest status, limit and letter.

    Each micro-batch upserts one row per account it contains. Sums and maxima can be merged in any
    order, so the result table is the only state needed.
    """
    decision_struct = latest_value_struct("decision_status", "decision_date").alias(
        "decision"
    )
    entries = union_tables(
        select_non_null_accounts(calls, F.lit(1).alias("calls")),
        select_non_null_accounts(decisions, decision_struct),
        select_non_null_accounts(
            changes,
            latest_value_struct("credit_limit_after", "change_date").alias("change"),
        ),
        select_non_null_accounts(
            letters,
            latest_value_struct("letter_code", "letter_trigger_date").alias("letter"),
        ),
    )
    table = _open_status_table(calls.sparkSession, monitor_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_account_totals(batch_df), batch_id=batch_id)

    return start(
        calls.sparkSession,
        idempotent_batch_writer(entries, table, upsert_batch),
        monitor_dir,
        trigger_interval,
    )


def read_account_status(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """Return one row per account seen in any feed, with a stage derived from its latest values."""
    stage = (
        F.when(~is_decided(), "undecided")
        .when(is_approved() & F.col("credit_limit_after").isNull(), "awaiting_change")
        .when(F.col("letter_code").isNull(), "awaiting_letter")
        .otherwise("complete")
    )
    value_columns = [
        "decision.decision_status",
        "change.credit_limit_after",
        "letter.letter_code",
    ]
    accounts = (
        _open_status_table(spark, monitor_dir)
        .read()
        .select(ACCOUNT, "calls", *value_columns)
    )
    return accounts.withColumn("stage", stage)


def run_stream_account_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep every account's stage up to date as calls, decisions, changes and letters arrive."""
    monitor_dir = f"{resolve_output_dir(spark, out_dir, 'stream')}/account_status"
    start_account_status(
        *read_feeds(spark, data_dir, _FEEDS, monitor_dir), monitor_dir
    ).awaitTermination()
    return read_account_status(spark, monitor_dir)

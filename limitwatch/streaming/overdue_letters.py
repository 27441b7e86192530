"""Streaming monitor for decisions that are still waiting for a letter.

A case is a distinct (account, status, decision date). Any letter to the account dated on or after
the decision closes the case, regardless of arrival order. "Today" is the latest load date in
either feed, so replaying historical logs reproduces the open cases as of that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.functions.checks import holds, is_decided
from limitwatch.operators.accounts import ACCOUNT, select_by_account, union_tables
from limitwatch.runtime import cached, resolve_output_dir
from limitwatch.sources.feeds import read_feeds
from limitwatch.sources.store import StoredTable
from limitwatch.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    start,
    result_table_path,
    idempotent_batch_writer,
)

GRACE_DAYS = 10
_CASE_COLUMNS = ("acct_decision_id", "decision_status", "decision_date")
_FEEDS = {
    "decision": [*_CASE_COLUMNS, "loaded_at"],
    "letter": ["account_number", "letter_trigger_date", "loaded_at"],
}


def _build_case_events(decisions: DataFrame, letters: DataFrame) -> DataFrame:
    """Union incoming cases with a summary row for each account that received new data.

    Summary rows have a null status and hold the account's latest letter date and load date across
    all batches so far. These two dates are the only streaming state.
    """
    account_events = union_tables(
        select_by_account(decisions, "loaded_at"),
        select_by_account(letters, "letter_trigger_date", "loaded_at"),
    )
    account_summaries = account_events.groupBy(
        F.col(ACCOUNT).alias("acct_decision_id")
    ).agg(
        F.max("letter_trigger_date").alias("last_letter_date"),
        F.max(F.col("loaded_at").cast("date")).alias("load_date"),
    )
    return union_tables(decisions.select(*_CASE_COLUMNS).dropna(), account_summaries)


def _update_open_cases(table: StoredTable, events: DataFrame, batch_id: int) -> None:
    """Add new cases, drop closed ones, and recompute days waiting as of the latest load date."""
    previous_as_of_date = F.lit(table.progress.get("today")).cast("date")
    as_of_date = events.agg(
        F.greatest(F.max("load_date"), previous_as_of_date).cast("string")
    ).first()[0]
    cases = events.where(is_decided()).select(*_CASE_COLUMNS)
    if table.exists:
        cases = table.read().select(*_CASE_COLUMNS).unionByName(cases)
    last_letters = events.select("acct_decision_id", "last_letter_date").dropna()
    days_waiting = F.datediff(F.lit(as_of_date).cast("date"), "decision_date")
    case_status = F.when(days_waiting > GRACE_DAYS, "overdue").otherwise("waiting")
    open_cases = (
        cases.distinct()
        .join(last_letters, "acct_decision_id", "left")
        .where(~holds(F.col("last_letter_date") >= F.col("decision_date")))
        .select(
            *_CASE_COLUMNS,
            days_waiting.alias("days_waiting"),
            case_status.alias("standing"),
        )
    )
    table.replace(open_cases, batch_id=batch_id, today=as_of_date)


def start_overdue_letters(
    decisions: DataFrame, letters: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of open cases, partitioned into 'waiting' and 'overdue'.

    Each batch processes only its own rows and the open cases; closed cases are never read again.
    """
    spark = decisions.sparkSession
    table = StoredTable(spark, result_table_path(folder), split_by="standing")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events:
            _update_open_cases(table, events, batch_id)

    writer = idempotent_batch_writer(
        _build_case_events(decisions, letters), table, write_batch
    ).outputMode("update")
    return start(spark, writer, folder, every, ROCKSDB_STATE_SETTINGS)


def read_overdue_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cases that have been open for more than `GRACE_DAYS` days."""
    cases = StoredTable(spark, result_table_path(folder)).read()
    return cases.where(F.col("standing") == "overdue").drop("standing")


def run_stream_overdue_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track decisions that still have no letter after ten days."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/overdue_letters"
    start_overdue_letters(
        *read_feeds(spark, data_dir, _FEEDS, folder), folder
    ).awaitTermination()
    return read_overdue_letters(spark, folder)

"""Streaming monitors for the call feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.functions.dates import month_partition
from limitwatch.operators.accounts import ACCOUNT
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.feeds import read_feed
from limitwatch.sources.row_sets import DeduplicatedTable
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import MergedTable
from limitwatch.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    start,
    result_table_path,
    idempotent_batch_writer,
)

# Deduplication key: rows that match on these columns are deliveries of the same call.
CALL_COLUMNS = (ACCOUNT, "call_date", "call_seconds", "call_note")


def _open_landed_calls_table(spark: SparkSession, folder: str) -> DeduplicatedTable:
    schema = TABLES["call_record"].schema(*CALL_COLUMNS).add("call_month", "string")
    epoch_day = F.unix_date("call_date")
    return DeduplicatedTable(
        spark,
        result_table_path(folder),
        schema,
        split_by="call_month",
        order_by=epoch_day,
    )


def start_landing_calls(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated calls to a table partitioned by `call_month`.

    The stream is stateless and deduplicates against the table, so duplicates are dropped no matter
    how late they arrive. For each month in a batch, it reads the digests in the batch's date range
    and appends one file, or more if the new rows do not fit in one.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _open_landed_calls_table(batch_df.sparkSession, folder).add(batch_df)

    calls_with_month = calls.select(
        *CALL_COLUMNS, month_partition("call_date").alias("call_month")
    )
    return start(
        calls.sparkSession,
        calls_with_month.writeStream.foreachBatch(write_batch),
        folder,
        every,
    )


def read_landed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored calls, including the `call_month` partition column."""
    return _open_landed_calls_table(spark, folder).read()


def run_stream_land_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the call feed into a table, dropping duplicate deliveries."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/landed_calls"
    calls = read_feed(spark, data_dir, "call_record", CALL_COLUMNS, folder)
    start_landing_calls(calls, folder).awaitTermination()
    return read_landed_calls(spark, folder).select(*CALL_COLUMNS)


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    """Merge counts by date: sum `responders` (a delta) and take the max of `calls` (cumulative)."""
    return counts.groupBy("call_date").agg(
        F.sum("responders").alias("responders"), F.max("calls").alias("calls")
    )


def _open_daily_counts_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(spark, result_table_path(folder), _merge_daily_counts)


def start_daily_responders(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain exact daily counts of distinct callers and total calls.

    The state has one entry per day and caller, plus one per day for the call total. Unlike
    `dropDuplicates`, an aggregation combines a frequent caller's rows before the shuffle.
    """
    # In a stream, current_timestamp() is the batch timestamp, even when the batch is replayed. A
    # (day, caller) pair is new only in the batch where its min and max batch timestamps are equal.
    caller_events = calls.select(
        "call_date",
        ACCOUNT,
        F.explode(F.array(ACCOUNT, F.lit(None))).alias("caller"),
        F.current_timestamp().alias("batch_time"),
    )
    is_new_caller = F.col("caller").isNotNull() & (
        F.min("batch_time") == F.max("batch_time")
    )
    updated_counts = caller_events.groupBy("call_date", "caller").agg(
        is_new_caller.cast("long").alias("responders"), F.count(ACCOUNT).alias("calls")
    )
    table = _open_daily_counts_table(calls.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_merge_daily_counts(batch_df), batch_id=batch_id)

    writer = idempotent_batch_writer(updated_counts, table, write_batch).outputMode(
        "update"
    )
    return start(calls.sparkSession, writer, folder, every, ROCKSDB_STATE_SETTINGS)


def read_daily_responders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored counts, one row per call date; calls with a null date share one row."""
    return _open_daily_counts_table(spark, folder).read()


def run_stream_daily_responders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily caller and call counts from the call feed."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/live_responders"
    calls = read_feed(spark, data_dir, "call_record", [ACCOUNT, "call_date"], folder)
    start_daily_responders(calls, folder).awaitTermination()
    return read_daily_responders(spark, folder)

"""Start streaming queries with exactly-once output across restarts and executor failures."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from limitwatch.runtime import PARTITIONS_SETTING, session_settings, shuffle_partitions
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.store import StoredTable

# For streams with per-account or per-call state. RocksDB keeps the state on disk rather than on
# the heap, in one store per partition, and each batch uploads only a changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns a shell command for every rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = Lock()


def result_table_path(folder: str) -> str:
    """Return the path of the result table under a monitor's `folder`."""
    return f"{folder}/table"


def idempotent_batch_writer(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch(batch_df, batch_id)` once per batch.

    `write_batch` must commit `batch_id` to the table. Spark replays the last batch after a restart.
    If it is already committed, it is still computed to update the streaming state, but not written.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            write_batch(batch_df, batch_id)
        elif batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"got batch {batch_id}, but the table holds batches up to {last_batch_id}"
            )

    return stream_df.writeStream.foreachBatch(write_once)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None,
    default_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with the trigger interval `every` (e.g. '1 minute'), or `availableNow` if unset.

    `default_settings` apply only to this query and never override the session's own settings.
    """
    default_settings = {
        PARTITIONS_SETTING: str(shuffle_partitions(spark)),
        **(default_settings or {}),
    }
    if HadoopPath(spark, folder).is_local():
        default_settings |= _LOCAL_CHECKPOINT_SETTINGS
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session's settings on start, so they can be restored immediately afterwards.
    with _QUERY_START_LOCK:
        missing_settings = {
            key: value
            for key, value in default_settings.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, missing_settings):
            return writer.start()

"""Read the campaign's logs as streams."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from limitwatch.runtime import map_concurrently
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.row_sets import add_files
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import conform_to_schema, read_table, table_path

# Target number of micro-batches for a backlog, so that an interruption loses only part of the
# work. More batches are used if one would exceed the byte limit.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 8 * 1024**3
_MAX_ROWS_PER_CHUNK = 250_000


def read_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    work_dir: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the given columns of a log as a stream, validated against the declared schema.

    A directory source is streamed in place, and files added later are picked up. A single-file
    source is split into chunks under `work_dir` so it can also be read in several micro-batches.
    Rows added to the file since the previous call are appended as new chunks. The call fails if
    previously ingested rows are missing from the file.
    """
    log = read_table(spark, data_dir, name).select(*columns)
    source = HadoopPath(spark, table_path(data_dir, name))
    if source.is_folder():
        source_schema = spark.read.parquet(source.path).schema
        return conform_to_schema(
            _read_parquet_stream(spark, source, source_schema, batch_bytes), name
        ).select(*columns)
    chunk_dir = source.at(
        _split_into_chunks(log, source, f"{work_dir}/archives/{name}")
    )
    return _read_parquet_stream(
        spark, chunk_dir, TABLES[name].schema(*columns), batch_bytes
    )


def _read_parquet_stream(
    spark: SparkSession,
    source_dir: HadoopPath,
    schema: StructType,
    batch_bytes: int | None,
) -> DataFrame:
    if batch_bytes is None:
        batch_bytes = min(source_dir.size() // BACKLOG_BATCHES + 1, MAX_BATCH_BYTES)
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_dir.path)


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Mapping[str, Sequence[str]],
    work_dir: str,
) -> list[DataFrame]:
    """Return one stream per entry in `feeds`, which maps log names to the columns to select."""
    return map_concurrently(
        spark,
        lambda name: read_feed(spark, data_dir, name, feeds[name], work_dir),
        feeds,
    )


def _split_into_chunks(log: DataFrame, file: HadoopPath, path: str) -> str:
    spark, version = log.sparkSession, file.version()
    chunks = StoredTable(spark, path)
    if not chunks.exists:
        rows_per_chunk = min(
            math.ceil(log.count() / BACKLOG_BATCHES), _MAX_ROWS_PER_CHUNK
        )
        chunks = StoredTable(
            spark, path, write_options={"maxRecordsPerFile": str(rows_per_chunk)}
        )
        chunks.replace(log, version=version)
    elif chunks.progress.get("version") != version:
        if not chunks.read().exceptAll(log).isEmpty():
            raise RuntimeError(
                f"{file.path} has lost rows; start the monitor in a new folder"
            )
        new_rows = log.exceptAll(chunks.read())
        chunk_dir = file.at(chunks.folders[0])
        add_files(new_rows, chunk_dir, maxRecordsPerFile=_MAX_ROWS_PER_CHUNK)
        chunks.record(version=version)
    return chunks.folders[0]

"""Cluster runtime utilities: shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from limitwatch.sources.files import HadoopPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_SETTING = "spark.limitwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_CONCURRENT_ACTIONS = 8

_parent_scratch_dir: ContextVar[str | None] = ContextVar(
    "enclosing_scratch", default=None
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles whose small partitions Spark will not coalesce.

    Without coalescing, Spark's default of 200 partitions is slow in local mode.
    """
    if is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the number of tasks needed to aggregate these tables within bounded memory."""
    rows_per_task = int(
        tables[0].sparkSession.conf.get(
            ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)
        )
    )
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    return max(1, math.ceil(row_count / rows_per_task))


def repartition_for_tasks(
    rows: DataFrame, tasks: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys` into max(`tasks`, cores) partitions, unless one task is enough.

    Spark sizes tasks by compressed bytes, but a hash table of narrow rows needs many times that
    much memory. An explicit partition count prevents Spark from coalescing the partitions.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(tasks, cores), *keys) if tasks > 1 else rows


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives their loss.

    On a cluster it must be set in `spark.checkpoint.dir`. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="limitwatch-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return `out_dir` if set, otherwise a unique path for the job under the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    parent_dir = _parent_scratch_dir.get() or f"{shared_folder(spark)}/limitwatch"
    return f"{parent_dir}/{job}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation after executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint_dataframe`, using Parquet so Spark knows the true size."""
    path = resolve_output_dir(rows.sparkSession, None, "copy")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager for a job's temporary tables, stored under the shared directory.

    The tables survive executor loss. They are deleted when the `with` block exits, so any result
    that depends on them must be written elsewhere first.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = HadoopPath(spark, resolve_output_dir(spark, None, job))
        self._tables: dict[DataFrame, HadoopPath] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    @contextmanager
    def enclosing(self) -> Iterator[None]:
        """Redirect the output of jobs without an `out_dir` here, so it is cleaned up as well."""
        token = _parent_scratch_dir.set(self._folder.path)
        try:
            yield
        finally:
            _parent_scratch_dir.reset(token)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return (self._folder / uuid.uuid4().hex).path

    def table(self, rows: DataFrame, split_by: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame that reads those files."""
        path = self.new_path()
        rows.write.parquet(path, partitionBy=split_by, compression="zstd")
        stored_df = self._spark.read.schema(rows.schema).parquet(path)
        self._tables[stored_df] = HadoopPath(self._spark, path)
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `table` without waiting for the context to exit."""
        for stored_df in tables:
            self._tables.pop(stored_df).remove()

    def release_part(self, split_by: str, value: int, *tables: DataFrame) -> None:
        """Delete one partition from each table. Later reads must filter out that partition."""
        for stored_df in tables:
            table_dir = self._tables[stored_df]
            for name in table_dir.names():
                if name == f"{split_by}={value}":
                    (table_dir / name).remove()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, returning results in input order.

    This keeps one action's straggler tasks from leaving the rest of the cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

"""Run vectorised functions on size-bounded Arrow data inside Spark tasks.

Callbacks take Arrow data and return a sequence of columns in schema order. An empty sequence
represents a result with no rows.
"""

from __future__ import annotations

import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from limitwatch.llm.arrays import iter_batch_bounds, to_bytes

BATCH_BYTES = 2 << 20
BATCH_ROWS = 1 << 14
_MIN_FILE_BYTES_PER_TASK = 4 << 20
_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()

Columns = Sequence
Schema = StructType | str


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it need not be installed on them."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}.zip"
        )
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.write(module, module.relative_to(_PACKAGE_DIR.parent))
        context.addPyFile(str(archive))
        _shipped_contexts.add(context)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small to give every core a task."""
    size_bytes = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if size_bytes < parallelism * _MIN_FILE_BYTES_PER_TASK
        else rows
    )


def _make_table_builder(
    spark: SparkSession, schema: Schema
) -> Callable[[Columns], pa.Table]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_arrays(
        [*columns] or [[]] * len(arrow_schema), schema=arrow_schema
    )


def concat_with_null_padding(*tables: dict[str, Sequence]) -> Columns:
    """Concatenate tables with different schemas, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, tables), promote_options="default").columns


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Stream each partition's batches through a function that yields any number of results."""
    build_table = _make_table_builder(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from build_table(columns).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: Schema
) -> DataFrame:
    """Apply a function to each batch of rows."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size. An oversized text stays intact in its own batch."""
    for batch in batches:
        for start, stop in iter_batch_bounds(
            to_bytes(batch["text"])[1], max_bytes, max_rows
        ):
            yield batch.slice(start, stop - start)


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    max_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply a function to batches that hold a bounded amount of `text`."""
    return map_partitions(
        rows,
        lambda batches: map(function, rebatch_by_text_size(batches, max_rows=max_rows)),
        schema,
    )


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Group by `key` and apply a function to each group. The caller must bound the group sizes."""
    build_table = _make_table_builder(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: build_table(function(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key`."""
    build_table = _make_table_builder(left.sparkSession, schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda left_group, right_group: build_table(function(left_group, right_group)),
        schema,
    )

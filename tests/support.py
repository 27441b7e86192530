"""Shared test helpers for writing tables, querying DuckDB and comparing rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from limitwatch import catalog
from limitwatch.operators import skew
from limitwatch.runtime import create_small_dataframe
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.schemas import TABLES

Rows = Sequence[tuple]

# Treat accounts with even a few rows as hot keys, and disable automatic broadcast joins.
LARGE_TABLE_CONF = {
    skew.ROWS_PER_SLICE_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def _schema(name: str, rows: Rows):
    """Return the table's declared schema, truncated to the row width if there are any rows."""
    columns = list(TABLES[name].columns)
    return TABLES[name].schema(*columns[: len(rows[0]) if rows else None])


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return create_small_dataframe(spark, rows, _schema(name, rows))


def write_file(path: Path, name: str, rows: Rows) -> None:
    schema = to_arrow_schema(_schema(name, rows))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each table as a single Parquet file."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def append_to_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Add a new Parquet file to each table's directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        file_index = len(list(table_dir.glob("*.parquet")))
        write_file(table_dir / f"delivery-{file_index}.parquet", name, rows)
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each known table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in (*TABLES, "documents"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:5]}, missing: {missing[:5]}"


def assert_matches(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows exactly match DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        connection.sql(sql).create("expected")
        expected = connection.table("expected")
        types = [str(dtype).lower() for dtype in expected.types]
        assert result_df.dtypes == list(
            zip(expected.columns, map(_SPARK_TYPES.get, types, types))
        )
        actual = connection.from_arrow(result_df.toArrow())
        # DuckDB's `except_` has EXCEPT ALL semantics, so extra duplicate rows are also detected.
        extra = actual.except_(expected).limit(5).fetchall()
        missing = expected.except_(actual).limit(5).fetchall()
    assert not extra and not missing, f"surplus: {extra}, missing: {missing}"


def assert_matches_sql(result_df: DataFrame, job: catalog.Job, data_dir: str) -> None:
    assert_matches(result_df, catalog.get_reference_sql(job), data_dir)


class Stopped(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(
    table_name: str, number: int, *, after: bool = False
) -> Iterator[None]:
    """Simulate a crash just before or after a table commit, once the data files are written."""
    original_create_text = HadoopPath.create_text

    def commit_or_crash(directory: HadoopPath, name: str, text: str) -> None:
        is_target = (
            directory.path.endswith(f"/{table_name}/commits")
            and int(Path(name).stem) == number
        )
        if after or not is_target:
            original_create_text(directory, name, text)
        if is_target:
            raise Stopped

    with mock.patch.object(HadoopPath, "create_text", commit_or_crash):
        with pytest.raises((Stopped, StreamingQueryException)) as exc_info:
            yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)

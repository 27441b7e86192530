"""Previews, column profiles and key integrity checks for validating the audit's source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.operators.accounts import ACCOUNT, select_by_account, union_tables
from limitwatch.runtime import (
    repartition_for_tasks,
    map_concurrently,
    create_small_dataframe,
    estimate_task_count,
)
from limitwatch.sources.tables import read_audited_tables

PREVIEW_ROWS = 20
_ISO_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_COLUMN_STATS_SQL = """struct(
    coalesce(sum(n) FILTER (WHERE is_{value}), 0) AS row_count,
    coalesce(sum(n) FILTER (WHERE is_{value} AND {value} IS NULL), 0) AS null_count,
    count({value}) AS distinct_count,
    coalesce(max(n) FILTER (WHERE {value} IS NOT NULL), 0) AS top_count,
    string(min({value})) AS min_value,
    string(max({value})) AS max_value
)"""


def _source_columns(table: DataFrame) -> list[str]:
    """Return the source column names, excluding the load timestamp added by the warehouse."""
    return [name for name in table.columns if name != "loaded_at"]


def preview_table(table: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `rows` arbitrary rows of a table.

    Rows are collected eagerly, so the scan stops as soon as it has enough. A `limit` inside a
    larger plan, or before a write, would open every file of the table.
    """
    return create_small_dataframe(table.sparkSession, table.take(rows), table.schema)


def preview_tables(
    tables: Mapping[str, DataFrame], rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `rows` arbitrary rows per table, numbered and serialized as untruncated JSON."""
    spark = next(iter(tables.values())).sparkSession

    def collect_preview(name: str) -> list[tuple[str, int, str]]:
        json_rows = tables[name].select(F.to_json(F.struct("*"), _ISO_TIMES)).take(rows)
        return [(name, row_no, row[0]) for row_no, row in enumerate(json_rows, start=1)]

    preview_rows = [
        row
        for table_rows in map_concurrently(spark, collect_preview, tables)
        for row in table_rows
    ]
    return create_small_dataframe(
        spark, preview_rows, "table_name string, row_no int, row_json string"
    )


def run_preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show up to 20 rows of each source table."""
    return preview_tables(read_audited_tables(spark, data_dir))


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    """Count value frequencies with one grouping set per column, then aggregate them into stats."""
    columns = _source_columns(table)
    aliases = [f"c{position}" for position in range(len(columns))]
    frequencies = (
        table.drop("loaded_at")
        .toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"grouping({alias}) = 0 AS is_{alias}") for alias in aliases),
        )
    )
    profiles = F.map_from_arrays(
        F.lit([column.lower() for column in columns]),
        F.array(*(F.expr(_COLUMN_STATS_SQL.format(value=alias)) for alias in aliases)),
    )
    return (
        frequencies.agg(profiles.alias("profiles"))
        .select(F.explode("profiles").alias("column_name", "figures"))
        .select(F.lit(name).alias("table_name"), "column_name", "figures.*")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, top value frequency, min and max.

    Each table is scanned once. Values are counted before the shuffle and keep their native type,
    so amounts and dates are compared correctly before the min and max are cast to strings.
    """
    return union_tables(
        *(_profile_table(name, table) for name, table in tables.items())
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, skew and range."""
    return column_profile(read_audited_tables(spark, data_dir))


def key_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's account keys that are null, duplicated, or missing from the 'base' table.

    `surplus_rows` counts rows that duplicate another row, ignoring the load timestamp.
    """

    def deduplicate_with_counts(name: str, table: DataFrame) -> DataFrame:
        source_cols = _source_columns(table)
        repartitioned_df = repartition_for_tasks(
            table, estimate_task_count(table), *source_cols
        )
        counts_df = repartitioned_df.groupBy(*source_cols).agg(
            F.count("*").alias("_copies")
        )
        return select_by_account(counts_df, F.col("_copies").alias(name))

    account_counts = (
        union_tables(
            *(deduplicate_with_counts(name, table) for name, table in tables.items())
        )
        .groupBy(ACCOUNT)
        .agg(
            *(total(name).alias(f"{name}_rows") for name in tables),
            *(F.count(name).alias(f"{name}_distinct") for name in tables),
        )
    )
    has_key = F.col(ACCOUNT).isNotNull()
    is_orphan = has_key & (F.col("base_rows") == 0)

    def build_metrics(name: str) -> Column:
        row_count = F.col(f"{name}_rows")
        return F.struct(
            F.lit(name).alias("table_name"),
            total(row_count).alias("row_count"),
            total(F.when(~has_key, row_count)).alias("null_key_rows"),
            F.count_if(has_key & (row_count > 0)).alias("accounts"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_accounts"),
            total(row_count - F.col(f"{name}_distinct")).alias("surplus_rows"),
            F.count_if(is_orphan & (row_count > 0)).alias("orphan_accounts"),
            total(F.when(is_orphan, row_count)).alias("orphan_rows"),
        )

    return account_counts.agg(
        F.array(*map(build_metrics, tables)).alias("tables")
    ).select(F.inline("tables"))


def run_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, duplicate and orphan account keys that drop or multiply rows in the audit."""
    return key_integrity(read_audited_tables(spark, data_dir))

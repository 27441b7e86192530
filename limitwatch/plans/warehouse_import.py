"""Import the five source tables from a warehouse, casting losslessly to the declared schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from limitwatch.functions.aggregates import total
from limitwatch.operators.accounts import union_tables
from limitwatch.runtime import resolve_output_dir, map_concurrently
from limitwatch.sources.schemas import AUDITED_TABLES, TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import conform_and_union, read_deliveries

# The declared types of account, amount and date columns.
_RECONCILED_TYPES = (LongType, DecimalType, DateType)


def _count_converted_rows(name: str, deliveries: Sequence[DataFrame]) -> Counter[str]:
    """Count, per column, the rows whose source type differs from the declared type."""
    counts = Counter()
    for delivery in deliveries:
        row_count = delivery.count()
        source_types = {field.name.lower(): field.dataType for field in delivery.schema}
        for column, declared_type in TABLES[name].columns.items():
            if source_types.get(column, declared_type) != declared_type:
                counts[column] += row_count
    return counts


def _column_totals(
    name: str, stored_df: DataFrame, converted_counts: Counter[str]
) -> DataFrame:
    def build_column_stats(column: str, data_type: DataType) -> Column:
        numeric_value = (
            F.unix_date(column) if data_type == DateType() else F.col(column)
        )
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(stored_df.schema[column].dataType.simpleString()).alias(
                "stored_type"
            ),
            F.count("*").alias("row_count"),
            F.lit(converted_counts[column]).cast("long").alias("converted_rows"),
            F.count_if(F.isnull(column)).alias("null_count"),
            total(numeric_value.cast("decimal(38,2)")).alias("total"),
        )

    column_stats = [
        build_column_stats(column, data_type)
        for column, data_type in TABLES[name].columns.items()
        if isinstance(data_type, _RECONCILED_TYPES) and column in stored_df.columns
    ]
    return stored_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def import_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, Sequence[DataFrame]],
    out_dir: str,
    date_format: str | None = None,
) -> DataFrame:
    """Conform each table's deliveries to its schema and write their union to `<out_dir>/<table>`.

    All deliveries are validated before any table is written, and a lossy cast raises `SchemaError`.
    Returns reconciliation totals for every stored account, amount and date column: row count,
    converted row count, null count and exact sum. Dates are summed as days since the Unix epoch.
    """

    def conform_table(name: str) -> DataFrame:
        return conform_and_union(deliveries[name], name, date_format)

    conformed = dict(
        zip(deliveries, map_concurrently(spark, conform_table, deliveries))
    )

    def load_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{out_dir}/{name}")
        table.replace(conformed[name])
        return _column_totals(
            name, table.read(), _count_converted_rows(name, deliveries[name])
        )

    return union_tables(*map_concurrently(spark, load_table, conformed))


def run_import_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = "",
) -> DataFrame:
    """Import Parquet tables with lossless type conversion and return per-column totals.

    Column types may differ between a table's files. String dates are parsed with `date_format`,
    which defaults to the session's date format.
    """
    deliveries = {
        name: read_deliveries(spark, data_dir, name) for name in AUDITED_TABLES
    }
    out_dir = resolve_output_dir(spark, out_dir, "warehouse_import")
    return import_deliveries(spark, deliveries, out_dir, date_format)

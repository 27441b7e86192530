"""Load the five source tables from CSV exports and compute control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.aggregates import total
from limitwatch.operators.accounts import distinct_accounts, union_tables
from limitwatch.runtime import resolve_output_dir, map_concurrently
from limitwatch.sources.csv_files import read_csv_table
from limitwatch.sources.schemas import AUDITED_TABLES, TABLES
from limitwatch.sources.store import StoredTable

_CONTROL_AMOUNTS = {"base": "credit_limit", "change_record": "credit_limit_after"}


def _table_totals(name: str, df: DataFrame) -> DataFrame:
    date_column = TABLES[name].date_column
    amount_column = _CONTROL_AMOUNTS.get(name)
    date = F.col(date_column) if date_column in df.columns else F.lit(None).cast("date")
    amount = F.col(amount_column) if amount_column else F.lit(None)
    char_counts = [
        total(F.length(column)) for column, dtype in df.dtypes if dtype == "string"
    ]
    totals = df.agg(
        F.count("*").alias("row_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.sum(amount.cast("decimal(18,2)")).alias("amount_total"),
        sum(char_counts, F.lit(0).cast("long")).alias("text_chars"),
    )
    # Count distinct accounts separately to shuffle only the account column, not every aggregate.
    account_count = distinct_accounts(df).agg(F.count("*")).scalar().alias("accounts")
    row_count_column, *other_columns = totals.columns
    return totals.select(
        F.lit(name).alias("table_name"), row_count_column, account_count, *other_columns
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct accounts, date range, limit sum and text length."""
    return union_tables(*(_table_totals(name, df) for name, df in tables.items()))


def run_import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Load `<table>.csv` exports losslessly into typed tables and return their control totals.

    A malformed date or amount fails the load and leaves that table unchanged.
    """
    out_dir = resolve_output_dir(spark, out_dir, "csv_import")

    def load_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{out_dir}/{name}")
        table.replace(read_csv_table(spark, data_dir, name, dateFormat=date_format))
        return table.read()

    return control_totals(
        dict(zip(AUDITED_TABLES, map_concurrently(spark, load_table, AUDITED_TABLES)))
    )

"""Persist the mapping from retired account numbers to current account numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limitwatch.operators.reissues import resolve_current_account_numbers
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table


def run_resolve_reissued_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current number for each retired account, so that logs can be joined to offers."""
    account_reissue = read_table(spark, data_dir, "account_reissue")
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'reissues')}/account_numbers"
    )
    with ScratchSpace(spark, "walks") as scratch, scratch.enclosing():
        table.replace(resolve_current_account_numbers(account_reissue))
    return table.read()

"""Maintain a table of each account's current decision through incremental upserts from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import is_decided
from limitwatch.plans.batches import DEFAULT_BATCHES, ingest_pending_rows
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.store import MergedTable, StoredTable
from limitwatch.sources.tables import read_table


def _latest_decisions(rows: DataFrame) -> DataFrame:
    """Return the latest decision per account, by date (nulls lowest), load time and status."""
    latest_by_account = rows.groupBy("acct_decision_id").agg(
        F.max(F.struct("decision_date", "loaded_at", "decision_status")).alias(
            "latest"
        ),
        F.sum("decision_rows").alias("decision_rows"),
    )
    return latest_by_account.select(
        "acct_decision_id",
        "latest.decision_status",
        "latest.decision_date",
        "latest.loaded_at",
        "decision_rows",
    )


def current_decisions(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the current decisions table: one row per account, with its total decision row count."""
    return MergedTable(spark, f"{out_dir}/current_decisions", _latest_decisions)


def upsert_current_decisions(
    decision: DataFrame, out_dir: str, batches: int = DEFAULT_BATCHES
) -> None:
    """Upsert the log rows not covered by a committed batch, regardless of their `loaded_at`.

    A late-arriving row with an older date never overwrites a newer decision. Rows missing an
    account or status are quarantined in `<out_dir>/unusable_decisions`.
    """
    spark = decision.sparkSession
    is_valid = F.col("acct_decision_id").isNotNull() & is_decided()
    quarantine = StoredTable(spark, f"{out_dir}/unusable_decisions")
    ingest_pending_rows(decision.where(~is_valid), "loaded_at", quarantine)
    table = current_decisions(spark, out_dir)
    valid_decisions = decision.where(is_valid).withColumn("decision_rows", F.lit(1))
    ingest_pending_rows(valid_decisions, "loaded_at", table, batches, _latest_decisions)


def run_upsert_current_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update and return the table of each account's current decision."""
    decision = read_table(spark, data_dir, "decision")
    out_dir = resolve_output_dir(spark, out_dir, "current_decisions")
    upsert_current_decisions(decision, out_dir, batches)
    return current_decisions(spark, out_dir).read()

"""Apply corrections to the offer list and build each offer's version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds
from limitwatch.functions.codes import DELETE, UPSERT
from limitwatch.operators.accounts import ACCOUNT, latest_offers
from limitwatch.operators.sequences import AccountSequence, Lead, Lag, RunningTotal
from limitwatch.operators.skew import find_skewed_accounts
from limitwatch.plans.batches import DEFAULT_BATCHES, ingest_pending_rows
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.store import MergedTable, StoredTable
from limitwatch.sources.tables import read_table, read_tables

# Columns of a stored offer entry. The first two determine the latest entry; nulls sort lowest.
_ENTRY_COLUMNS = ("updated_at", "update_id", "deleted", "credit_limit", "offer_amount")


def _is_known_kind() -> Column:
    return holds(F.col("update_kind").isin(UPSERT, DELETE))


def _latest_entries(entries: DataFrame) -> DataFrame:
    latest = entries.groupBy(ACCOUNT).agg(
        F.max(F.struct(*_ENTRY_COLUMNS)).alias("entry")
    )
    return latest.select(ACCOUNT, "entry.*")


def _open_offer_table(spark: SparkSession, out_dir: str) -> MergedTable:
    return MergedTable(spark, f"{out_dir}/offer_list", _latest_entries)


def merge_base_updates(
    base: DataFrame,
    base_update: DataFrame,
    out_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Initialize the offer table from `base` if it does not exist, then merge pending updates.

    The latest update per account wins, regardless of arrival order. Deletes are kept as
    tombstones so that an older upsert cannot restore the account. Updates of an unknown kind are
    quarantined in `<out_dir>/unknown_updates`.
    """
    spark = base.sparkSession
    table = _open_offer_table(spark, out_dir)
    if not table.exists:
        initial_metadata = {
            "updated_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        table.replace(
            latest_offers(base)
            .withColumns(initial_metadata)
            .select(ACCOUNT, *_ENTRY_COLUMNS)
        )
    quarantine = StoredTable(spark, f"{out_dir}/unknown_updates")
    invalid_df = base_update.where(~_is_known_kind())
    ingest_pending_rows(invalid_df, "update_id", quarantine, is_serial_number=True)
    valid_df = base_update.where(_is_known_kind())
    valid_df = valid_df.withColumn("deleted", F.col("update_kind") == DELETE)
    ingest_pending_rows(
        valid_df, "update_id", table, batches, _latest_entries, is_serial_number=True
    )


def read_current_offers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current offers. `last_update_id` is null for offers that were never updated."""
    offers = _open_offer_table(spark, out_dir).read().where(~F.col("deleted"))
    last_update = F.col("update_id").alias("last_update_id")
    return offers.select(ACCOUNT, "credit_limit", "offer_amount", last_update)


def run_merge_base_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge corrections into the stored offer list, handling late and duplicate updates."""
    base, base_update = read_tables(spark, data_dir, "base", "base_update")
    out_dir = resolve_output_dir(spark, out_dir, "offer_list")
    merge_base_updates(base, base_update, out_dir, batches)
    return read_current_offers(spark, out_dir)


def offer_history(base_update: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per version of an updated offer, from `valid_from` to `valid_to`.

    An upsert with new terms opens a version; the next such upsert, or a delete, closes it. For
    updates with the same timestamp, the last to arrive (highest `update_id`) wins.
    """
    updates = base_update.where(_is_known_kind())
    is_open = F.col("update_kind") == UPSERT
    terms = F.struct(
        is_open.alias("is_open"),
        F.when(is_open, F.col("credit_limit")).alias("credit_limit"),
        F.when(is_open, F.col("offer_amount")).alias("offer_amount"),
    )
    states = updates.groupBy(ACCOUNT, "updated_at").agg(
        F.max_by(terms, "update_id").alias("terms")
    )
    hour_bucket = F.struct(F.col("updated_at").cast("date"), F.hour("updated_at"))
    sequence = AccountSequence(
        ["updated_at"], block=hour_bucket, hot=find_skewed_accounts(updates)
    )
    changes = sequence.add(states, before=Lag(F.col("terms"))).where(
        ~F.col("terms").eqNullSafe(F.col("before"))
    )
    versions = sequence.add(
        changes,
        version_no=RunningTotal(F.col("terms.is_open").cast("int")),
        valid_to=Lead(F.col("updated_at")),
    )
    return versions.where("terms.is_open").select(
        ACCOUNT,
        F.col("version_no").cast("int"),
        "terms.credit_limit",
        "terms.offer_amount",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )


def run_offer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each updated offer, with its terms and validity periods."""
    history = offer_history(read_table(spark, data_dir, "base_update"))
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'offer_history')}/offer_history"
    )
    table.replace(history)
    return table.read()

"""Normalize and deduplicate the letter log, so that incorrect letters are not missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import holds
from limitwatch.functions.text import normalize_spelling
from limitwatch.operators.accounts import union_tables
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table


def standardize_letters(letter: DataFrame) -> DataFrame:
    """Normalize the spelling of known codes and languages, then deduplicate the letters.

    `copies` is the number of source rows. `reject_reason` is the first match of 'no_account',
    'no_date', 'unknown_code' and 'unknown_language', or null for a valid letter.
    """
    deduplicated = letter.groupBy(
        "account_number",
        normalize_spelling("letter_code", codes.TEMPLATES).alias("letter_code"),
        normalize_spelling("language", codes.LANGUAGES).alias("language"),
        "letter_trigger_date",
    ).agg(F.count("*").alias("copies"), F.min("loaded_at").alias("first_loaded_at"))
    reject_reason = (
        F.when(F.col("account_number").isNull(), "no_account")
        .when(F.col("letter_trigger_date").isNull(), "no_date")
        .when(~holds(F.col("letter_code").isin(*codes.TEMPLATES)), "unknown_code")
        .when(~holds(F.col("language").isin(*codes.LANGUAGES)), "unknown_language")
    )
    return deduplicated.withColumn("reject_reason", reject_reason)


def run_standardize_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid letters to a clean table, quarantine the rest, and return the union of both."""
    letter = read_table(spark, data_dir, "letter")
    out_dir = resolve_output_dir(spark, out_dir, "clean_letters")
    is_valid = F.col("reject_reason").isNull()
    clean_table = StoredTable(spark, f"{out_dir}/clean_letters")
    quarantine = StoredTable(spark, f"{out_dir}/rejected_letters")
    with ScratchSpace(spark, "letters") as scratch:
        letters = scratch.table(standardize_letters(letter))
        quarantine.replace(letters.where(~is_valid))
        clean_table.replace(letters.where(is_valid).drop("reject_reason"))
    return union_tables(clean_table.read(), quarantine.read())

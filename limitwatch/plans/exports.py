"""Export work lists for the print shop and the mailing team as CSV files with headers.

Each export overwrites the previous one, so a list's directory can be delivered as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import (
    holds,
    is_wrong_language,
    expected_template,
    target_limit,
)
from limitwatch.operators.account_days import DAY, select_dated_events
from limitwatch.operators.accounts import (
    ACCOUNT,
    distinct_accounts,
    select_by_account,
    latest_offers,
    union_tables,
)
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.published import PublishedTable
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table, read_tables


def export_list(
    df: DataFrame, out_dir: str, name: str, partition_column: str
) -> DataFrame:
    """Write CSV files partitioned by `partition_column` and return the rows read back from them."""
    table = PublishedTable(
        df.sparkSession, out_dir, name, partition_column, file_format="csv"
    )
    # Rebalancing writes one file per small partition and still spreads large ones over many tasks.
    table.replace(df.hint("rebalance", partition_column))
    return table.read()


def resend_list(letter: DataFrame) -> DataFrame:
    """Return the templates to resend to each account that received wrong-language letters.

    A template is excluded if it was sent on or after the date of the last wrong-language letter.
    """
    sent_letters = select_dated_events(
        letter, "letter_trigger_date", "letter_code", "language"
    )
    resend_candidates = (
        sent_letters.where(is_wrong_language())
        .groupBy(ACCOUNT, expected_template().alias("resend_code"), "language")
        .agg(F.max(DAY).alias("last_wrong_date"))
    )
    last_sent_dates = (
        sent_letters.where(F.col("letter_code").isin(*codes.TEMPLATES))
        .groupBy(ACCOUNT, F.col("letter_code").alias("resend_code"))
        .agg(F.max(DAY).alias("last_sent"))
    )
    return (
        resend_candidates.join(last_sent_dates, [ACCOUNT, "resend_code"], "left")
        .where(~holds(F.col("last_sent") >= F.col("last_wrong_date")))
        .drop("last_sent")
        .withColumnRenamed(ACCOUNT, "account_number")
    )


def run_export_resend_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the letters to reprint in the correct language, partitioned by language."""
    resends = resend_list(read_table(spark, data_dir, "letter"))
    return export_list(
        resends, resolve_output_dir(spark, out_dir, "resend"), "resend_list", "language"
    )


def non_responders(
    base: DataFrame, call_record: DataFrame, decision: DataFrame
) -> DataFrame:
    """Return the latest offer for each account with no call or decision records.

    `problem` is the reason that offer cannot be mailed again, or null if it is valid. There is no
    fallback to an older offer.
    """
    responders = distinct_accounts(
        union_tables(select_by_account(call_record), select_by_account(decision))
    )
    reject_reason = (
        F.when(F.col("offer_date").isNull(), "no_date")
        .when(F.col("credit_limit").isNull(), "no_limit")
        .when(~holds(F.col("offer_amount") > 0), "no_amount")
    )
    unanswered_offers = latest_offers(base).join(responders, ACCOUNT, "left_anti")
    return unanswered_offers.withColumns(
        {"should_up_to": target_limit(), "problem": reject_reason}
    )


def run_export_reminder_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a reminder list of accounts that never responded, partitioned by offer date.

    Accounts whose latest offer is invalid are quarantined in `<out_dir>/unusable_offers` instead.
    """
    tables = read_tables(spark, data_dir, "base", "call_record", "decision")
    out_dir = resolve_output_dir(spark, out_dir, "reminder")
    is_valid = F.col("problem").isNull()
    with ScratchSpace(spark, "non_responders") as scratch:
        unanswered_offers = scratch.table(non_responders(*tables))
        StoredTable(spark, f"{out_dir}/unusable_offers").replace(
            unanswered_offers.where(~is_valid)
        )
        reminders = unanswered_offers.where(is_valid).drop("credit_limit", "problem")
        return export_list(reminders, out_dir, "reminder_list", "offer_date")

"""Drill-down views of the intermediate results behind the audit reports.

Use these views to trace a disputed metric to its source rows and counts, before the reports'
own filters apply. Nothing is deduplicated, and null account keys never match in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import (
    flag,
    is_approved,
    is_wrong_language,
    is_wrong_limit,
    language_check_result,
    limit_error,
    target_limit,
)
from limitwatch.functions.dates import month_label, truncate_to_month
from limitwatch.operators.accounts import ACCOUNT, select_by_account
from limitwatch.operators.decisions import (
    accounts_per_status,
    run_approval_decline_rates,
    run_decision_rates_of_base,
    status_coverage,
)
from limitwatch.operators.letters import (
    DECISION_COLUMNS,
    LETTER_COLUMNS,
    LETTER_TABLES,
    join_decided_offers_to_letters,
    join_offers_to_letters,
)
from limitwatch.operators.limits import LIMIT_TABLES, limit_flags
from limitwatch.operators.monitoring import FLAG_COLUMNS, run_monitoring_report
from limitwatch.operators.quality import PREVIEW_ROWS
from limitwatch.operators.response import campaign_population
from limitwatch.operators.skew import join_by_account
from limitwatch.sources.tables import read_table, read_tables

# Offers


def run_offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the offer list as the reports read it."""
    return read_table(spark, data_dir, "base")


def run_offer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 20 arbitrary offers."""
    return run_offer_list(spark, data_dir).limit(PREVIEW_ROWS)


def run_offer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every offer with the target limit expected after approval."""
    return run_offer_list(spark, data_dir).withColumn("should_up_to", target_limit())


def run_offers_per_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the offer rows after fan-out from a left join to decisions."""
    base, decision = read_tables(spark, data_dir, "base", "decision")
    return join_by_account(base, optional=[select_by_account(decision)])


def run_offers_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the monitoring report without its flag columns."""
    return run_monitoring_report(spark, data_dir).drop(*FLAG_COLUMNS)


# Decisions, and the numerators and denominators of their rates


def run_account_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the account and status of every decision."""
    decision = read_table(spark, data_dir, "decision")
    return decision.select("acct_decision_id", F.col("decision_status").alias("status"))


def run_decision_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the reporting month of every decision."""
    decision = read_table(spark, data_dir, "decision")
    return decision.select(
        "acct_decision_id", month_label("decision_date").alias("des")
    )


def run_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the decision rows that count as approvals."""
    return read_table(spark, data_dir, "decision").where(is_approved())


def run_decision_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decision rows with a non-null account, the denominator of the approval rate."""
    return read_table(spark, data_dir, "decision").agg(
        F.count("acct_decision_id").alias("n")
    )


def run_approval_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the approval rows; the count is null if the decision table is empty."""
    approval_count = F.sum(F.when(is_approved(), 1).otherwise(0))
    return read_table(spark, data_dir, "decision").agg(approval_count.alias("n"))


def run_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall approval rate."""
    return run_approval_decline_rates(spark, data_dir).select(
        F.col("approval_rate").alias("rate")
    )


def run_decisions_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decision rows with a non-null account per status."""
    decision = read_table(spark, data_dir, "decision")
    return decision.groupBy("decision_status").agg(
        F.count("acct_decision_id").alias("n")
    )


def run_accounts_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per status."""
    return accounts_per_status(read_table(spark, data_dir, "decision")).toDF(
        "decision_status", "n"
    )


def run_status_counts_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show distinct account counts per status with their denominator, the total offer count."""
    base, decision = read_tables(spark, data_dir, "base", "decision")
    population = F.when(F.col("status").isNotNull(), campaign_population(base).scalar())
    return accounts_per_status(decision).withColumn("total_population", population)


def run_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's share of all offers."""
    return run_decision_rates_of_base(spark, data_dir).drop("number")


def run_status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offered accounts per status, and how many of them have a decision row."""
    return status_coverage(*read_tables(spark, data_dir, "base", "decision"))


# Limits, regardless of decision status


def _join_offers_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    base, decision, change_record = read_tables(spark, data_dir, *LIMIT_TABLES)
    logs = [
        select_by_account(decision),
        select_by_account(change_record, "credit_limit_after"),
    ]
    return join_by_account(
        select_by_account(base, "credit_limit", "offer_amount"), optional=logs
    )


def run_limit_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show target minus new limit for every offer, approved or not."""
    return _join_offers_to_changes(spark, data_dir).select(
        ACCOUNT, limit_error().alias("mismatch")
    )


def run_off_target_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the nonzero differences between target and new limit, approved or not."""
    return run_limit_differences(spark, data_dir).where(F.col("mismatch") != 0)


def run_off_target_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose new limit differs from the target, approved or not."""
    return run_off_target_amounts(spark, data_dir).select(ACCOUNT)


def run_off_target_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all offers, approved or not, flagged '1' where the new limit differs from the target."""
    mismatch_flag = flag(is_wrong_limit(), otherwise=None).alias("mismatch_flag")
    return _join_offers_to_changes(spark, data_dir).select(ACCOUNT, mismatch_flag)


def run_offers_with_limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join offers to their limit flags by account."""
    base, decision, change_record = read_tables(spark, data_dir, *LIMIT_TABLES)
    flags = limit_flags(base, decision, change_record).withColumn(ACCOUNT, F.col("acc"))
    return join_by_account(base, optional=[flags])


# Letters


def run_letter_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the language check result for every letter."""
    letter = read_table(spark, data_dir, "letter")
    return letter.select(
        "account_number", language_check_result().alias("check_language")
    )


def run_english_letters_to_french_holders(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Show English letters sent to French-speaking cardholders, regardless of decision status."""
    letter = read_table(spark, data_dir, "letter")
    return letter.where((F.col("language") == codes.FRENCH) & is_wrong_language())


def run_decisions_with_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join decisions to letters by account, including accounts with no offer."""
    decision, letter = read_tables(spark, data_dir, "decision", "letter")
    letters = select_by_account(letter, "account_number", *LETTER_COLUMNS)
    joined = join_by_account(
        select_by_account(decision, *DECISION_COLUMNS), optional=[letters]
    )
    return joined.withColumnRenamed(ACCOUNT, "acct_decision_id")


def run_decided_without_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decided accounts whose letter is missing or has a null date."""
    joined = join_decided_offers_to_letters(
        *read_tables(spark, data_dir, *LETTER_TABLES)
    )
    return joined.where(F.col("letter_trigger_date").isNull()).select(ACCOUNT)


def run_letter_month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's decision month to its letter month using <, <= and >."""
    decision_month = truncate_to_month("decision_date")
    letter_month = truncate_to_month("letter_trigger_date")
    comparisons = {
        "lt": decision_month < letter_month,
        "le": decision_month <= letter_month,
        "gt": decision_month > letter_month,
    }
    joined = join_offers_to_letters(*read_tables(spark, data_dir, *LETTER_TABLES))
    return joined.withColumns(comparisons).select(ACCOUNT, *comparisons)


def run_letter_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the number of days from letter date to decision date for every offer."""
    joined = join_offers_to_letters(*read_tables(spark, data_dir, *LETTER_TABLES))
    return joined.select(
        ACCOUNT, F.datediff("decision_date", "letter_trigger_date").alias("n_days")
    )

"""Letter template reports: usage by language, wrong-language letters and repeated mailings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.checks import (
    holds,
    is_wrong_language,
    language_check_result,
    expected_template,
)
from limitwatch.functions.text import normalize_spelling
from limitwatch.operators.account_days import (
    DAY,
    aggregate_account_days,
    select_dated_events,
    account_day_window,
)
from limitwatch.operators.accounts import ACCOUNT
from limitwatch.operators.letters import LETTER_COLUMNS
from limitwatch.operators.spikes import mark_spikes
from limitwatch.sources.tables import read_table


def template_language_usage(letter: DataFrame) -> DataFrame:
    """Count letters and distinct accounts per raw template and language, with the check result."""
    usage = letter.groupBy("letter_code", "language").agg(
        F.count("*").alias("letters"),
        F.count_distinct("account_number").alias("accounts"),
    )
    return usage.withColumn("check_language", language_check_result())


def run_template_language_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage counts and the language check result for each template and language."""
    return template_language_usage(read_table(spark, data_dir, "letter"))


def hidden_wrong_letters(letter: DataFrame) -> DataFrame:
    """Return letters that fail the language check only after normalizing case and whitespace.

    Code and language keep their raw values; `right_code` is the expected template.
    """
    normalized = letter.where(~holds(is_wrong_language())).select(
        F.struct("account_number", *LETTER_COLUMNS).alias("logged"),
        normalize_spelling("letter_code", codes.TEMPLATES).alias("letter_code"),
        normalize_spelling("language", codes.LANGUAGES).alias("language"),
    )
    mismatches = normalized.where(is_wrong_language())
    return mismatches.select("logged.*", expected_template().alias("right_code"))


def run_hidden_wrong_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wrong-language letters that the language check misses due to case or whitespace."""
    return hidden_wrong_letters(read_table(spark, data_dir, "letter"))


def repeated_letters(letter: DataFrame) -> DataFrame:
    """Return accounts sent the same template on multiple days, with the longest daily streak."""
    letters_with_code = letter.where(F.col("letter_code").isNotNull())
    daily_letters = aggregate_account_days(
        select_dated_events(
            letters_with_code, "letter_trigger_date", "letter_code", letter_rows=1
        ),
        by=["letter_code"],
    )
    window = account_day_window("letter_code")
    is_consecutive = holds(F.datediff(DAY, F.lag(DAY).over(window)) == 1)
    streak_length = F.datediff(DAY, F.max("streak_start").over(window)) + 1
    return (
        daily_letters.withColumn("streak_start", F.when(~is_consecutive, F.col(DAY)))
        .withColumn("streak", streak_length.cast("long"))
        .groupBy(F.col(ACCOUNT).alias("account_number"), "letter_code")
        .agg(
            F.count("*").alias("mailing_days"),
            F.sum("letter_rows").alias("letter_rows"),
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            F.max("streak").alias("longest_streak"),
        )
        .where(F.col("mailing_days") > 1)
    )


def run_repeated_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were sent the same letter on multiple days, e.g. by a stuck print job."""
    return repeated_letters(read_table(spark, data_dir, "letter"))


def wrong_language_spike_days(letter: DataFrame) -> DataFrame:
    """Compare each letter date's wrong-language rate with that of the preceding four weeks."""
    daily_counts = (
        letter.where(F.col("letter_trigger_date").isNotNull())
        .groupBy("letter_trigger_date")
        .agg(
            F.count("*").alias("letters"),
            F.count_if(is_wrong_language()).alias("wrong_letters"),
        )
    )
    return mark_spikes(
        daily_counts, "letter_trigger_date", cases="letters", faults="wrong_letters"
    )


def run_wrong_language_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an unusually high rate of wrong-language letters."""
    return wrong_language_spike_days(read_table(spark, data_dir, "letter"))

"""Audit rules, defined as expressions over source table columns.

Conditions follow SQL's three-valued logic: they evaluate to null when an input is missing. Each
report decides whether a null result counts as a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limitwatch.functions import codes
from limitwatch.functions.dates import truncate_to_month


def is_approved() -> Column:
    """Check whether the decision is an approval."""
    return F.col("decision_status") == codes.APPROVED


def is_declined() -> Column:
    """Check whether the decision is a decline."""
    return F.col("decision_status") == codes.DECLINED


def is_decided() -> Column:
    """Check whether the decision status is non-null. Any string counts, even an empty one."""
    return F.col("decision_status").isNotNull()


def target_limit() -> Column:
    """Return the expected limit for an approved account: its old limit plus the offer amount."""
    return F.col("credit_limit") + F.col("offer_amount")


def limit_error() -> Column:
    """Return the target minus the actual limit, to the cent. Positive means it was set too low."""
    return target_limit() - F.col("credit_limit_after")


def is_wrong_limit() -> Column:
    """Check whether the actual limit differs from the target."""
    return limit_error() != 0


def is_letter_in_earlier_month() -> Column:
    """Check whether the letter predates the decision's calendar month (month-level rule)."""
    return F.col("letter_trigger_date") < truncate_to_month("decision_date")


def is_notified() -> Column:
    """Check whether a decision exists and the letter is dated on or after it (day-level rule)."""
    return is_decided() & (F.col("letter_trigger_date") >= F.col("decision_date"))


def is_wrong_language() -> Column:
    """Check whether a French-language cardholder received an English template, or vice versa."""
    language = F.col("language")
    code = F.col("letter_code")
    return ((language == codes.FRENCH) & code.isin(*codes.ENGLISH_TEMPLATES)) | (
        (language == codes.ENGLISH) & code.isin(*codes.FRENCH_TEMPLATES)
    )


def language_check_result() -> Column:
    """Return 'Wrong' for a language mismatch and 'Correct' otherwise, even for unknown codes."""
    return F.when(is_wrong_language(), "Wrong").otherwise("Correct")


def expected_template() -> Column:
    """Map a mismatched letter code to the equivalent template in the cardholder's language."""
    suffix = F.when(
        F.col("language") == codes.FRENCH, codes.TEMPLATE_SUFFIXES[codes.FRENCH]
    ).otherwise(codes.TEMPLATE_SUFFIXES[codes.ENGLISH])
    return F.concat(F.substring("letter_code", 1, 2), suffix)


def template_decision_status() -> Column:
    """Return the decision status implied by the letter template, or null for unknown templates."""
    code = F.col("letter_code")
    return F.when(code.isin(*codes.APPROVAL_TEMPLATES), codes.APPROVED).when(
        code.isin(*codes.DECLINE_TEMPLATES), codes.DECLINED
    )


def holds(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column, otherwise: str | None = "0") -> Column:
    """Return a report flag: '1' if the condition is true, `otherwise` if it is false or null."""
    return F.when(condition, "1").otherwise(otherwise)

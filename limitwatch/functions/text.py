"""Strict parsers for string columns. Each returns null for malformed input.

A plain cast is too lenient for an audit: it silently rounds to two decimals and accepts '2024-1-5'
or '+12'. The patterns end in `\\z` because `$` would allow a trailing newline.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PATTERN = r"^[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
_DATE_PATTERN = r"^(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def parse_digits(text: Column) -> Column:
    """Parse an integer of 1 to 18 ASCII digits, such as an account number or line count."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, 1 to 10 integer digits and up to 2 decimals."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(12,2)"))


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date in the year 1900 or later."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def normalize_spelling(text: Column | str, canonical_values: Sequence[str]) -> Column:
    """Trim spaces and map the text to a canonical value if one matches, ignoring ASCII case.

    Uses the regex `(?i)` flag because uppercasing would also match Unicode variants such as the
    long s.
    """
    trimmed = F.trim(text)
    normalized = F.when(trimmed.isin(*canonical_values), trimmed)
    for value in canonical_values:
        normalized = normalized.when(
            trimmed.rlike(rf"(?i)^{re.escape(value)}\z"), value
        )
    return normalized.otherwise(trimmed)

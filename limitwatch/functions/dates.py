"""Calendar month expressions.

Formatting a date is several times more expensive than truncating it, so operators compare and group
by `truncate_to_month` and apply `month_label` only to output rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MONTH_PARTITION = "none"
# The logs use dates on or before this one as placeholders for unknown dates.
LAST_PLACEHOLDER_DATE = "1970-01-01"


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date, "yyyy-MM")


def month_partition(date: Column | str) -> Column:
    """Return the partition value for a date: its `month_label`, or 'none' if it is null."""
    return F.coalesce(month_label(date), F.lit(NULL_MONTH_PARTITION))

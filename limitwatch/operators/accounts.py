"""Helpers for the account key, whose column name varies by table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwatch.functions.checks import is_approved

ACCOUNT = "acct_num"
_KEY_COLUMNS = (ACCOUNT, "acct_decision_id", "account_number")


def get_account_column(df: DataFrame) -> str:
    """Return the name of the table's account key column."""
    return next(name for name in _KEY_COLUMNS if name in df.columns)


def select_by_account(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the account key, aliased to `acct_num`, and the given columns."""
    return df.select(F.col(get_account_column(df)).alias(ACCOUNT), *columns)


def select_non_null_accounts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply `select_by_account` and drop rows with a null account."""
    return select_by_account(df, *columns).where(F.col(ACCOUNT).isNotNull())


def distinct_accounts(df: DataFrame) -> DataFrame:
    """Return the table's distinct non-null accounts."""
    return select_non_null_accounts(df).distinct()


def approved_accounts(decision: DataFrame) -> DataFrame:
    """Return the distinct accounts that were approved at least once."""
    return distinct_accounts(decision.where(is_approved()))


def latest_offers(base: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest offer per account, breaking ties by highest limit, then highest amount.

    Nulls rank lowest. `extra_cols` are included in the result and break any remaining ties.
    """
    offer = F.struct("offer_date", "credit_limit", "offer_amount", *extra_cols).alias(
        "offer"
    )
    latest = (
        select_non_null_accounts(base, offer)
        .groupBy(ACCOUNT)
        .agg(F.max("offer").alias("offer"))
    )
    return latest.select(ACCOUNT, "offer.*")


def offer_columns(base: DataFrame, beside: tuple[str, ...]) -> list[Column]:
    """Return all offer columns, raising if any collide with the report columns in `beside`."""
    conflicting_cols = [name for name in base.columns if name.lower() in beside]
    if conflicting_cols:
        raise ValueError(
            f"rename these columns of base, the report needs their names: {conflicting_cols}"
        )
    return [quoted_col(name) for name in base.columns]


def quoted_col(name: str) -> Column:
    """Return a quoted column reference, safe for names containing dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)

"""Monitoring reports that combine the credit limit check with both letter checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.checks import (
    flag,
    holds,
    is_approved,
    is_decided,
    is_notified,
    is_wrong_language,
    is_wrong_limit,
)
from limitwatch.operators.accounts import (
    ACCOUNT,
    offer_columns,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.letters import (
    DECISION_COLUMNS,
    LETTER_COLUMNS,
    join_decided_offers_to_letters,
    is_missing_by_month,
)
from limitwatch.operators.limits import limit_flags
from limitwatch.operators.skew import (
    find_skewed_accounts,
    join_by_account,
    mark_skewed_accounts,
    repeat_rows,
)
from limitwatch.sources.tables import read_tables

REPORT_TABLES = ("base", "decision", "letter", "change_record")
FLAG_COLUMNS = ("mismatch_flag", "missing_letter_flag", "wrong_letter_flag")
_LOG_COLUMNS = (*DECISION_COLUMNS, *LETTER_COLUMNS)
_MAX_INLINE_COPIES = 1000


def _select_report_logs(
    decision: DataFrame,
    letter: DataFrame,
    change_record: DataFrame,
    carry: Sequence[str] = (),
) -> list[DataFrame]:
    """Select `acct_num` and the report columns from the three logs, dropping null accounts."""

    def select_columns(log_df: DataFrame, *columns: str) -> DataFrame:
        return select_non_null_accounts(
            log_df, *columns, *(name for name in carry if name in log_df.columns)
        )

    return [
        select_columns(decision, *DECISION_COLUMNS),
        select_columns(letter, *LETTER_COLUMNS),
        select_columns(change_record, "credit_limit_after"),
    ]


def monitoring_report(
    base: DataFrame,
    decision: DataFrame,
    letter: DataFrame,
    change_record: DataFrame,
    among: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Left-join offers to their decisions, letters and limit changes, and add three '1'/'0' flags.

    - `mismatch_flag`: approved, and the new limit differs from the old limit plus the offer.
    - `missing_letter_flag`: set unless the row has a decision and a letter dated on or after it.
      Offers with no response are therefore flagged too.
    - `wrong_letter_flag`: the letter uses the wrong language's template, with or without a decision.

    All offer columns are preserved. Rows are not deduplicated: two decisions and three letters
    produce six rows. `account_audit_summary` reports the same findings in one row per account.

    `among`, a DataFrame of distinct `acct_num` values, filters the report to those accounts.
    `carry` names extra columns to include, each of which must come from one of the logs.
    """
    log_cols = (*_LOG_COLUMNS, "credit_limit_after", *carry)
    offer_cols = offer_columns(base, beside=(*log_cols, *FLAG_COLUMNS))
    logs = _select_report_logs(decision, letter, change_record, carry)
    return join_by_account(base, optional=logs, among=among).select(
        *offer_cols,
        *log_cols,
        flag(is_approved() & is_wrong_limit()).alias("mismatch_flag"),
        flag(~holds(is_notified())).alias("missing_letter_flag"),
        flag(is_wrong_language()).alias("wrong_letter_flag"),
    )


def run_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every offer with its decision, letter and new limit, flagged by all three checks."""
    return monitoring_report(*read_tables(spark, data_dir, *REPORT_TABLES))


def _count_flags(
    in_scope: Column,
    is_flagged: Column,
    default_flag: str | None,
    count_if: Callable[[Column], Column],
) -> Column:
    """Count in-scope rows per flag value ('1' or `default_flag`); null if no rows are in scope."""
    n_in_scope = count_if(in_scope)
    n_flagged = count_if(in_scope & is_flagged)
    counts = F.array(
        F.struct(F.lit("1").alias("flag"), n_flagged.alias("rows")),
        F.struct(
            F.lit(default_flag).alias("flag"), (n_in_scope - n_flagged).alias("rows")
        ),
    )
    return F.when(n_in_scope > 0, counts)


def _count_letter_flags(
    in_scope: Column, count_if: Callable[[Column], Column]
) -> list[Column]:
    return [
        _count_flags(in_scope, is_missing_by_month(), None, count_if).alias(
            "missing_letter_flag"
        ),
        _count_flags(in_scope, is_wrong_language(), "0", count_if).alias(
            "wrong_letter_flag"
        ),
    ]


def _count_flags_single_join(
    base: DataFrame, decision: DataFrame, letter: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Join offers, decisions and letters and add flag counts, for accounts that fit in one task.

    A single four-table join covers all three checks: the limit check counts the rows for an
    account's first letter, and the letter checks count the rows for its first limit change.
    """
    account_window = Window.partitionBy(ACCOUNT)
    is_subsequent_row = F.row_number().over(account_window.orderBy(ACCOUNT)) > 1
    is_first_letter, is_first_change = (
        ~holds(F.col(f"_further_{log}")) for log in ("letter", "change")
    )

    def count_per_account(condition: Column) -> Column:
        return F.count(F.when(condition, True)).over(account_window)

    limit_counts = _count_flags(
        is_first_letter & is_approved(), is_wrong_limit(), None, count_per_account
    )
    flag_counts = [
        limit_counts.alias("mismatch_flag"),
        *_count_letter_flags(is_first_change & is_decided(), count_per_account),
    ]
    return (
        base.join(decision, ACCOUNT, "left")
        .join(letter.withColumn("_further_letter", is_subsequent_row), ACCOUNT, "left")
        .join(
            change_record.withColumn("_further_change", is_subsequent_row),
            ACCOUNT,
            "left",
        )
        .select("*", *flag_counts)
        .where(is_first_change)
    )


def _count_flags_salted(
    base: DataFrame, decision: DataFrame, letter: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Return the same rows as `_count_flags_single_join`, using salted joins to handle skew."""
    all_rows = F.lit(True)
    limit_counts = _count_flags(
        all_rows, F.col("mismatch_flag") == "1", None, F.count_if
    )
    limit_flags_df = limit_flags(base, decision, change_record).withColumnRenamed(
        "acc", ACCOUNT
    )
    offer_letters_df = join_decided_offers_to_letters(base, decision, letter)
    return join_by_account(
        base,
        optional=[decision, letter],
        summaries=[
            limit_flags_df.groupBy(ACCOUNT).agg(limit_counts.alias("mismatch_flag")),
            offer_letters_df.groupBy(ACCOUNT).agg(
                *_count_letter_flags(all_rows, F.count_if)
            ),
        ],
    )


def _with_copy_counts(df: DataFrame, offer_cols: list[Column]) -> DataFrame:
    """Explode each row into one row per flag combination, with its repeat count in `_copies`."""
    copies = F.lit(1)
    for name in FLAG_COLUMNS:
        row_count = F.coalesce(F.col(name)["rows"], F.lit(1))
        df = df.withColumn(name, F.explode_outer(name)).where(row_count > 0)
        copies = copies * row_count
    flags = [F.col(name)["flag"].alias(name) for name in FLAG_COLUMNS]
    return df.select(*offer_cols, *_LOG_COLUMNS, *flags, copies.alias("_copies"))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `_copies` times, repartitioning only the few rows with large counts.

    Both branches reuse the same shuffle files.
    """
    copies = F.col("_copies")
    explode_expr = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    low_fanout_df = (
        df.where(copies <= _MAX_INLINE_COPIES)
        .withColumn("_copies", explode_expr)
        .drop("_copies")
    )
    return union_tables(
        low_fanout_df, repeat_rows(df.where(copies > _MAX_INLINE_COPIES), "_copies")
    )


def monitoring_report_composed(
    base: DataFrame, decision: DataFrame, letter: DataFrame, change_record: DataFrame
) -> DataFrame:
    """Join every offer, with its decisions and letters, to the three flag reports by account.

    The reports are `limit_flags`, `missing_letter_flags` and `wrong_letter_flags`. Unlike in
    `monitoring_report`, letters are checked by month, flags can be null, and a flag may come from
    another row of the same account: one decision with n letters produces n cubed rows.

    The flags are aggregated to counts per account, deferring the fan-out to the last step.
    Non-skewed accounts need one shuffle per table. Skewed accounts are salted across tasks.
    """
    offer_cols = offer_columns(
        base, beside=(*_LOG_COLUMNS, "credit_limit_after", *FLAG_COLUMNS)
    )
    tables = [base, *_select_report_logs(decision, letter, change_record)]
    if (skewed_accounts := find_skewed_accounts(*tables)) is None:
        return _explode_copies(
            _with_copy_counts(_count_flags_single_join(*tables), offer_cols)
        )
    marked_tables = [
        mark_skewed_accounts(table, skewed_accounts).drop("_hot_slices")
        for table in tables
    ]
    non_skewed_tables = [
        table.where("_hot_side IS NULL").drop("_hot_side") for table in marked_tables
    ]
    skewed_tables = [
        table.where("_hot_side IS NOT NULL").drop("_hot_side")
        for table in marked_tables
    ]
    return union_tables(
        _explode_copies(
            _with_copy_counts(_count_flags_single_join(*non_skewed_tables), offer_cols)
        ),
        repeat_rows(
            _with_copy_counts(_count_flags_salted(*skewed_tables), offer_cols),
            "_copies",
        ),
    )


def run_monitoring_report_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monitoring report by joining the three separate flag reports on account."""
    return monitoring_report_composed(*read_tables(spark, data_dir, *REPORT_TABLES))

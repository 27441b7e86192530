"""Alert on limit mismatches and wrong-language letters as soon as the required events arrive."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitwatch.functions.checks import (
    is_approved,
    is_wrong_language,
    expected_template,
    target_limit,
)
from limitwatch.operators.accounts import (
    ACCOUNT,
    distinct_accounts,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.skew import repeat_rows
from limitwatch.runtime import (
    cached,
    resolve_output_dir,
    shuffle_partitions,
    map_concurrently,
)
from limitwatch.sources.feeds import read_feed, read_feeds
from limitwatch.sources.row_sets import DeduplicatedTable
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import MergedTable
from limitwatch.sources.tables import read_table
from limitwatch.streaming.sinks import start, result_table_path, idempotent_batch_writer

_LIMIT_FEEDS = {
    "decision": ["acct_decision_id", "decision_status"],
    "change_record": ["account_number", "credit_limit_after"],
}
_LIMIT_ALERT_SCHEMA = "acct_num bigint, should_up_to decimal(13,2), set_limit decimal(12,2), mismatch decimal(14,2)"
_LETTER_COLUMNS = tuple(TABLES["letter"].required)


def cache_for_joins(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache a static table partitioned by account to avoid a read and shuffle per micro-batch."""
    return cached(df.repartition(shuffle_partitions(df.sparkSession), ACCOUNT))


def distinct_targets(base: DataFrame) -> DataFrame:
    """Return the distinct target limits (`should_up_to`) for each offered account."""
    return (
        select_non_null_accounts(base, target_limit().alias("should_up_to"))
        .dropna()
        .distinct()
    )


def _open_limit_alerts_table(
    spark: SparkSession, monitor_dir: str
) -> DeduplicatedTable:
    return DeduplicatedTable(spark, result_table_path(monitor_dir), _LIMIT_ALERT_SCHEMA)


def _find_alert_candidates(
    targets: DataFrame, events: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the approvals and limit mismatches to store or alert on. `events` must be distinct.

    `is_new` flags rows not yet in `state`. `is_due` flags mismatches that need an alert: the
    account is approved, and either the limit change or the approval is in `events`.
    """
    approvals = events.where("is_approval").select(ACCOUNT)
    mismatches = (
        targets.join(events, ACCOUNT)
        .select(ACCOUNT, "should_up_to", "set_limit")
        .withColumn("mismatch", F.col("should_up_to") - F.col("set_limit"))
        .where(F.col("mismatch") != 0)
    )
    batch_and_state = union_tables(
        union_tables(approvals, mismatches).withColumn("in_batch", F.lit(True)),
        state.join(distinct_accounts(events), ACCOUNT).withColumn(
            "in_batch", F.lit(False)
        ),
    )
    duplicate_window = Window.partitionBy(*mismatches.columns)
    account_window = Window.partitionBy(ACCOUNT)
    is_approval = F.col("mismatch").isNull()
    in_batch = F.col("in_batch")
    has_approval = F.bool_or(is_approval).over(account_window)
    approved_in_batch = F.bool_or(is_approval & in_batch).over(account_window)
    return (
        batch_and_state.repartition(ACCOUNT)
        .withColumn("is_approval", is_approval)
        .withColumn("is_new", F.bool_and(in_batch).over(duplicate_window))
        .withColumn(
            "is_due", ~is_approval & (approved_in_batch | (has_approval & in_batch))
        )
        .where("is_new OR is_due")
    )


def start_limit_alerts(
    targets: DataFrame,
    decisions: DataFrame,
    changes: DataFrame,
    monitor_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per account, target and mismatched limit, once the account is approved.

    `targets` comes from `distinct_targets`, ideally cached with `cache_for_joins`. A limit change
    may arrive any time before or after the approval. Approved accounts and mismatches are stored
    in two state tables, which each micro-batch reads once to match events and identify new rows.
    Alerts are deduplicated and are not retracted if the limit is later corrected.
    """
    spark = targets.sparkSession
    approvals_table = DeduplicatedTable(
        spark, f"{monitor_dir}/approved", f"{ACCOUNT} bigint"
    )
    mismatches_table = DeduplicatedTable(
        spark, f"{monitor_dir}/wrong_limits", _LIMIT_ALERT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state = union_tables(approvals_table.read(), mismatches_table.read())
        with (
            cached(batch_df.distinct()) as events,
            cached(_find_alert_candidates(targets, events, state)) as candidates,
        ):
            _open_limit_alerts_table(spark, monitor_dir).add(candidates.where("is_due"))
            state_updates = {
                approvals_table: candidates.where("is_new AND is_approval"),
                mismatches_table: candidates.where("is_new AND NOT is_approval"),
            }
            map_concurrently(
                spark,
                lambda table: table.add(state_updates[table], all_new=True),
                state_updates,
            )

    events = union_tables(
        select_non_null_accounts(
            decisions.where(is_approved()), F.lit(True).alias("is_approval")
        ),
        select_non_null_accounts(
            changes, F.col("credit_limit_after").alias("set_limit")
        ),
    )
    return start(
        spark,
        events.writeStream.foreachBatch(process_batch),
        monitor_dir,
        trigger_interval,
    )


def read_limit_alerts(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """Return the stored alerts. A positive `mismatch` means the limit was set too low."""
    return _open_limit_alerts_table(spark, monitor_dir).read()


def run_stream_limit_mismatch_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert as soon as an approval and a mismatched limit change have both arrived."""
    base = read_table(spark, data_dir, "base")
    monitor_dir = f"{resolve_output_dir(spark, out_dir, 'stream')}/limit_alerts"
    feeds = read_feeds(spark, data_dir, _LIMIT_FEEDS, monitor_dir)
    with cache_for_joins(distinct_targets(base)) as targets:
        start_limit_alerts(targets, *feeds, monitor_dir).awaitTermination()
    return read_limit_alerts(spark, monitor_dir)


def _open_language_alerts_table(spark: SparkSession, monitor_dir: str) -> MergedTable:
    return MergedTable(spark, result_table_path(monitor_dir), lambda alerts: alerts)


def start_language_alerts(
    offered_accounts: DataFrame,
    letters: DataFrame,
    monitor_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per wrong-language letter to an offered account. The query is stateless.

    `offered_accounts` comes from `distinct_accounts(base)`, ideally cached with `cache_for_joins`.
    To limit skew, duplicate letters are aggregated into one row with a count before the join, so
    an account's join input scales with its distinct dates rather than its letter count.
    """
    table = _open_language_alerts_table(offered_accounts.sparkSession, monitor_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        letter_counts = batch_df.groupBy(*_LETTER_COLUMNS).count()
        alerts = offered_accounts.join(
            letter_counts, F.col("account_number") == F.col(ACCOUNT)
        ).drop(ACCOUNT)
        alerts = alerts.withColumn("right_code", expected_template())
        table.upsert(repeat_rows(alerts, "count"), batch_id=batch_id)

    writer = idempotent_batch_writer(
        letters.where(is_wrong_language()), table, write_batch
    )
    return start(offered_accounts.sparkSession, writer, monitor_dir, trigger_interval)


def read_language_alerts(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """Return the stored alerts, each with the expected letter code in `right_code`."""
    return _open_language_alerts_table(spark, monitor_dir).read()


def run_stream_wrong_language_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each letter as it is triggered, so that wrong-language letters can be stopped."""
    base = read_table(spark, data_dir, "base")
    monitor_dir = f"{resolve_output_dir(spark, out_dir, 'stream')}/language_alerts"
    letters = read_feed(spark, data_dir, "letter", _LETTER_COLUMNS, monitor_dir)
    with cache_for_joins(distinct_accounts(base)) as offered_accounts:
        start_language_alerts(offered_accounts, letters, monitor_dir).awaitTermination()
    return read_language_alerts(spark, monitor_dir)

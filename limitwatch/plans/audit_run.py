"""End-to-end audit job that reads the five source tables and persists the results.

<out_dir>/previews/<table>    sample rows from each source table
<out_dir>/<result>            one table per entry in `RESULTS`
<out_dir>/manifest            row count of each result, written last
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from limitwatch.operators import decisions, letters, limits, monitoring, response
from limitwatch.operators.accounts import get_account_column
from limitwatch.operators.quality import preview_table
from limitwatch.operators.skew import find_skewed_accounts, none_hot
from limitwatch.runtime import (
    cached,
    resolve_output_dir,
    shuffle_partitions,
    map_concurrently,
    create_small_dataframe,
)
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import input_stamp, read_audited_tables

# Result name -> (report function, source tables or upstream results). Most expensive run first.
RESULTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "monitoring_report": (monitoring.monitoring_report, monitoring.REPORT_TABLES),
    "letter_timing_decided": (letters.letter_timing_decided, letters.LETTER_TABLES),
    "limit_mismatches": (limits.limit_mismatches, limits.LIMIT_TABLES),
    "limit_mismatch_amounts": (limits.signed_errors, ("limit_mismatches",)),
    "wrong_language_letters": (letters.wrong_language_letters, letters.LETTER_TABLES),
    "early_letters": (letters.early_letters, ("decision", "letter")),
    "daily_responders": (response.daily_responders, ("call_record",)),
    "decision_rates": (decisions.decision_rates, ("decision",)),
    "approval_decline_rates": (decisions.approval_decline_rates, ("decision",)),
}
_MANIFEST_SCHEMA = "result_name string, row_count bigint"


@contextmanager
def partitioned_by_account(
    tables: dict[str, DataFrame],
) -> Iterator[dict[str, DataFrame]]:
    """Repartition each table by account and cache it, so that later joins avoid a shuffle.

    Log rows with a null account never match and are dropped. If any account is skewed, nothing is
    cached, since each join then partitions the tables differently.
    """
    spark = tables["base"].sparkSession
    tables = {
        name: df if name == "base" else df.dropna(subset=get_account_column(df))
        for name, df in tables.items()
    }
    if find_skewed_accounts(*tables.values()) is not None:
        yield tables
        return
    with none_hot(spark), ExitStack() as stack:

        def repartition_and_cache(df: DataFrame) -> DataFrame:
            account_column = get_account_column(df)
            cached_df = stack.enter_context(
                cached(df.repartition(shuffle_partitions(spark), account_column))
            )
            # Spark's planner uses a cached table's partitioning only once it is materialized.
            cached_df.count()
            return cached_df

        yield dict(
            zip(tables, map_concurrently(spark, repartition_and_cache, tables.values()))
        )


def run_campaign_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = "",
) -> DataFrame:
    """Run the nine audit reports, write each in full, and return the manifest.

    All five tables are validated before anything is written. A restart reuses results completed
    from the same source files and computes the rest. String dates are parsed with `date_format`,
    which defaults to the session's format.
    """
    tables = read_audited_tables(spark, data_dir, date_format)
    out_dir = resolve_output_dir(spark, out_dir, "campaign_audit")
    fingerprint = input_stamp(spark, data_dir, tables, date_format)
    available_inputs, join_inputs = dict(tables), {}

    def write_if_stale(subdir: str, compute: Callable[[], DataFrame]) -> StoredTable:
        table = StoredTable(spark, f"{out_dir}/{subdir}")
        if table.progress != {"input_stamp": fingerprint}:
            table.replace(compute(), input_stamp=fingerprint)
        return table

    def write_preview(name: str) -> None:
        write_if_stale(
            f"previews/{name}", lambda: preview_table(tables[name]).coalesce(1)
        )

    def write_result(name: str) -> tuple[str, int]:
        build_report, input_names = RESULTS[name]
        sources = join_inputs if len(input_names) > 1 else available_inputs
        available_inputs[name] = write_if_stale(
            name, lambda: build_report(*map(sources.get, input_names))
        ).read()
        return name, available_inputs[name].count()

    def run_reports() -> DataFrame:
        map_concurrently(spark, write_preview, tables)
        row_counts: dict[str, int] = {}
        report_tables = {name: tables[name] for name in monitoring.REPORT_TABLES}
        with partitioned_by_account(report_tables) as partitioned:
            join_inputs.update(partitioned)
            while pending := [name for name in RESULTS if name not in row_counts]:
                ready = [
                    name
                    for name in pending
                    if available_inputs.keys() >= set(RESULTS[name][1])
                ]
                row_counts.update(map_concurrently(spark, write_result, ready))
        return create_small_dataframe(
            spark, row_counts.items(), _MANIFEST_SCHEMA
        ).coalesce(1)

    return write_if_stale("manifest", run_reports).read()

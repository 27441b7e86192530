"""Audit one delivery of text files in isolation, with lineage from report rows to source lines.

    <out_dir>/delivery/<feed>        accepted lines from valid files, as five typed tables
    <out_dir>/delivery/quarantine    corrupt files in full, plus rejected lines from valid files
    <out_dir>/delivery/files         each file's verdict and data line counts by outcome
    <out_dir>/delivery/report        the monitoring report for the typed tables, written last

A file that fails its control totals could be missing any line, so it is quarantined in full. The
report flags the accounts in such a file, since their findings may change once it is corrected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds
from limitwatch.operators.accounts import ACCOUNT, distinct_accounts, union_tables
from limitwatch.operators.monitoring import REPORT_TABLES, monitoring_report
from limitwatch.plans.extracts import (
    FEED_FIELDS,
    QUARANTINE,
    extract_control_totals,
    is_data_line,
    parse_extract_lines,
    typed_columns,
)
from limitwatch.runtime import ScratchSpace, resolve_output_dir, map_concurrently
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import input_stamp, read_table

FILES, REPORT = "files", "report"
# Report column name for each table's `line_id`.
_LINE_IDS = {
    "base": "base_line_id",
    "decision": "decision_line_id",
    "letter": "letter_line_id",
    "change_record": "change_line_id",
}


def open_delivery_table(spark: SparkSession, out_dir: str, name: str) -> StoredTable:
    """Open a feed's typed table, or the `QUARANTINE`, `FILES` or `REPORT` table."""
    return StoredTable(spark, f"{out_dir}/delivery/{name}")


def _is_file_accepted() -> Column:
    return F.col("verdict") == "ok"


def _route_lines(extract_line: DataFrame, file_verdicts: DataFrame) -> DataFrame:
    """Parse lines and assign a `destination`, keeping headers and trailers of corrupt files."""
    lines = union_tables(
        parse_extract_lines(extract_line), extract_line.where(~is_data_line())
    )
    reason = F.when(_is_file_accepted(), F.col("reject_reason")).otherwise(
        F.col("verdict")
    )
    routing_columns = {
        "reason": reason,
        "destination": F.when(reason.isNull(), F.col("feed")).otherwise(QUARANTINE),
        "line_text": F.when(reason.isNotNull(), F.col("line_text")),
    }
    lines_with_verdict = lines.join(
        file_verdicts.select("file_name", "verdict"), "file_name"
    )
    return lines_with_verdict.where(is_data_line() | ~_is_file_accepted()).withColumns(
        routing_columns
    )


def _file_outcomes(file_verdicts: DataFrame, quarantined_lines: DataFrame) -> DataFrame:
    rejects_per_file = (
        quarantined_lines.where(_is_file_accepted()).groupBy("file_name").count()
    )
    rejected_count = F.coalesce("count", F.lit(0))
    held_back_count = F.when(_is_file_accepted(), 0).otherwise(F.col("data_lines"))
    return file_verdicts.join(rejects_per_file, "file_name", "left").select(
        *file_verdicts.columns,
        (F.col("data_lines") - rejected_count - held_back_count).alias("loaded_lines"),
        rejected_count.alias("rejected_lines"),
        held_back_count.alias("held_back_lines"),
    )


def split_delivery(
    extract_line: DataFrame, scratch: ScratchSpace
) -> dict[str, DataFrame]:
    """Return the five typed tables, `QUARANTINE` and `FILES` by name, parsing each line once.

    In the quarantine, `reason` is the file's verdict if the file is corrupt, and otherwise the
    line's `reject_reason`. `acct_num` is populated where the line itself could be parsed.
    """
    line_columns = list(TABLES["extract_line"].required)
    extract_line = extract_line.select(*line_columns)
    # Materialize the verdicts so Spark has size statistics: it broadcasts them if they are small,
    # and otherwise splits join partitions skewed by a very large file.
    file_verdicts = scratch.table(extract_control_totals(extract_line))
    routed_lines = scratch.table(
        _route_lines(extract_line, file_verdicts), split_by="destination"
    )

    def filter_by_destination(destination: str) -> DataFrame:
        return routed_lines.where(F.col("destination") == destination)

    typed_tables = {
        feed: filter_by_destination(feed).select(
            *typed_columns(feed), "line_id", "file_name"
        )
        for feed in FEED_FIELDS
    }
    return typed_tables | {
        QUARANTINE: filter_by_destination(QUARANTINE).select(
            *line_columns, "reason", "reject_reason", ACCOUNT
        ),
        FILES: _file_outcomes(file_verdicts, filter_by_destination(QUARANTINE)),
    }


def build_report_with_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the monitoring report from a split delivery, with the source line IDs of each row.

    A row is `provisional` if its account is on a quarantined line from a feed the report uses.
    """
    base, *logs = (
        tables[name].drop("file_name").withColumnRenamed("line_id", _LINE_IDS[name])
        for name in REPORT_TABLES
    )
    quarantined_accounts = distinct_accounts(
        tables[QUARANTINE].where(F.col("feed").isin(*REPORT_TABLES))
    )
    base = base.join(
        quarantined_accounts.withColumn("provisional", F.lit(True)), ACCOUNT, "left"
    )
    line_id_columns = [_LINE_IDS[name] for name in REPORT_TABLES]
    report = monitoring_report(base, *logs, carry=line_id_columns[1:])
    value_columns = report.drop(*line_id_columns, "provisional").columns
    return report.select(
        *line_id_columns,
        *value_columns,
        holds(F.col("provisional")).alias("provisional"),
    )


def run_audit_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process a delivery's raw lines into a stored report, quarantining corrupt files.

    A restart reuses tables completed from the same delivery and writes the rest. Running on a
    corrected delivery overwrites all tables.
    """
    extract_line = read_table(spark, data_dir, "extract_line")
    out_dir = resolve_output_dir(spark, out_dir, "delivery")
    expected_progress = {"input_stamp": input_stamp(spark, data_dir, ["extract_line"])}
    table_names = [*FEED_FIELDS, QUARANTINE, FILES]
    tables = {name: open_delivery_table(spark, out_dir, name) for name in table_names}
    if stale_names := [
        name for name in table_names if tables[name].progress != expected_progress
    ]:
        with ScratchSpace(spark, "delivery") as scratch:
            outputs = split_delivery(extract_line, scratch)
            map_concurrently(
                spark,
                lambda name: tables[name].replace(outputs[name], **expected_progress),
                stale_names,
            )
    report = open_delivery_table(spark, out_dir, REPORT)
    if report.progress != expected_progress:
        report.replace(
            build_report_with_lineage(
                {name: tables[name].read() for name in table_names}
            ),
            **expected_progress,
        )
    return report.read()

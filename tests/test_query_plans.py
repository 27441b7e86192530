"""Test the reports' physical plans for the properties they need to scale."""

import contextlib
import io
import re

import pytest

from limitwatch import catalog
from limitwatch.operators.accounts import get_account_column, union_tables
from limitwatch.operators.monitoring import REPORT_TABLES, monitoring_report
from limitwatch.plans import audit_run, publish
from limitwatch.runtime import ScratchSpace, session_settings
from limitwatch.sources.tables import conform_to_schema, read_tables
from tests.support import assert_matches_sql

REPORT_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if ".operators." in job.__module__
}


@pytest.fixture
def plan(spark, sample_dir):
    def explain(name: str) -> str:
        buffer = io.StringIO()
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, large_table_conf), contextlib.redirect_stdout(
            buffer
        ):
            REPORT_JOBS[name](spark, sample_dir).explain()
        return buffer.getvalue()

    return explain


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|Broadcast", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monitoring_report", 4),
        ("limit_mismatches", 3),
        ("decided_limit_changes", 3),
        ("letter_timing_all", 3),
        ("account_audit_summary", 1),
        ("flag_changes_since_cutoff", 1),
        ("approvals_without_change", 1),
        ("audit_terms_in_force", 4),
        ("call_episodes", 2),
        ("decision_letter_match", 2),
        ("account_timeline", 2),
        ("hidden_wrong_letters", 0),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


def test_composed_report_scans_and_shuffles_each_table_once(spark, sample_dir, capsys):
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, static_plan_conf):
        REPORT_JOBS["monitoring_report_composed"](spark, sample_dir).explain()
    plan_text = capsys.readouterr().out
    # The fifth shuffle redistributes the heavily duplicated rows.
    assert (plan_text.count("FileScan"), plan_text.count("- Exchange")) == (4, 5)


def test_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(decision_status,AP)" in plan("limit_mismatch_amounts")
    assert "EqualTo(language,French)" in plan("wrong_language_letters")
    for name in (
        "daily_responders",
        "campaign_funnel",
        "process_paths",
        "calls_after_letters",
    ):
        assert "call_note" not in plan(name)


@pytest.mark.parametrize("name", ["largest_limit_errors", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


def test_tables_bucketed_by_account_join_without_shuffle(spark, tangled_dir, capsys):
    tables = []
    for name, df in zip(REPORT_TABLES, read_tables(spark, tangled_dir, *REPORT_TABLES)):
        df.write.bucketBy(4, get_account_column(df)).saveAsTable(f"bucketed_{name}")
        tables.append(conform_to_schema(spark.table(f"bucketed_{name}"), name))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = monitoring_report(*tables)
        report.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert_matches_sql(report, REPORT_JOBS["monitoring_report"], tangled_dir)


def test_audit_joins_add_no_shuffle_to_prepartitioned_tables(
    spark, tangled_dir, capsys
):
    tables = dict(zip(REPORT_TABLES, read_tables(spark, tangled_dir, *REPORT_TABLES)))
    # Rows with a null account would fan out to billions if they were joined to each other.
    null_key_rows = spark.range(1000).select()
    tables = {name: union_tables(df, null_key_rows) for name, df in tables.items()}
    join_reports = [entry for entry in audit_run.RESULTS.values() if len(entry[1]) > 1]
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, audit_run.partitioned_by_account(tables) as partitioned_tables:
        for build_report, input_names in join_reports:
            build_report(*map(partitioned_tables.get, input_names)).explain()
            plan_text = capsys.readouterr().out
            assert "Join" in plan_text and "ENSURE_REQUIREMENTS" not in plan_text


def test_single_month_report_filters_each_table_before_join(spark, sample_dir, capsys):
    tables = read_tables(spark, sample_dir, *REPORT_TABLES)
    untruncated_metadata = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with untruncated_metadata, ScratchSpace(spark, "month") as scratch:
        publish.build_report_for_months(tables, ["2024-01"], scratch).explain()
    plan_text = capsys.readouterr().out
    assert "GreaterThanOrEqual(decision_date,2024-01-01)" in plan_text
    assert "LessThan(decision_date,2024-02-01)" in plan_text
    for name in REPORT_TABLES:
        after_last_join = plan_text[: plan_text.index(f"/{name}.parquet")].rpartition(
            "Join "
        )[2]
        assert "LeftSemi" in after_last_join and "Exchange" not in after_last_join

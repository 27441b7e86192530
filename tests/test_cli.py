"""Test the CLI and the default working directory for jobs."""

from unittest import mock

import pytest

from limitwatch import catalog, cli, runtime, session
from limitwatch.operators.estimates import run_audit_sample
from limitwatch.plans.publish import published_report
from limitwatch.runtime import session_settings
from limitwatch.sources.store import StoredTable
from tests.support import assert_same_rows


@pytest.fixture
def main(spark):
    # The CLI reuses the test SparkSession, so restore the settings it changes afterwards.
    with session_settings(spark, session.SQL_DEFAULTS):
        yield cli.main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.discover_jobs())


def test_report_is_printed_and_saved(spark, main, tangled_dir, tmp_path, capsys):
    main(["audit_sample", tangled_dir, "--out-dir", str(tmp_path), "--seed", "9"])
    assert "stratum_size" in capsys.readouterr().out
    stored_df = StoredTable(spark, tmp_path / "audit_sample").read()
    assert_same_rows(stored_df, run_audit_sample(spark, tangled_dir, seed=9))


def test_output_dir_and_options_are_passed_to_job(spark, main, tangled_dir, tmp_path):
    options = ["--out-dir", str(tmp_path), "--months", "2024-01", "none"]
    main(["publish_monitoring_report", tangled_dir, *options])
    months = (
        published_report(spark, tmp_path).read().select("decision_month").distinct()
    )
    assert_same_rows(months, [("2024-01",), ("none",)])


def mock_cluster_session(shared_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = shared_dir
    return spark


def test_each_run_gets_unique_output_dir_under_shared_dir():
    spark = mock_cluster_session("/shared/")
    first_dir, second_dir = (
        runtime.resolve_output_dir(spark, None, "audit") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith("/shared/limitwatch/audit-")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.shared_folder(mock_cluster_session(None))

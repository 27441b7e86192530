"""Test that large aggregations scale their partition count with row count and keep their results."""

import re

import pytest

from limitwatch import catalog
from limitwatch.runtime import ROWS_PER_TASK_SETTING, session_settings
from tests.support import assert_matches_sql

AGGREGATION_JOBS = [
    "account_audit_summary",
    "audit_across_reissues",
    "flag_changes_since_cutoff",
    "key_integrity",
    "report_fanout",
]


@pytest.mark.parametrize("name", AGGREGATION_JOBS)
def test_rows_per_task_determines_partition_count(spark, sample_dir, capsys, name):
    max_partitions = []
    for rows_per_task in (10, 5):
        with session_settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
            catalog.discover_jobs()[name](spark, sample_dir).explain()
        partition_counts = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
        )
        max_partitions.append(max(map(int, partition_counts), default=0))
    assert max_partitions[0] >= 1500 and max_partitions[1] == pytest.approx(
        2 * max_partitions[0], abs=1
    )


@pytest.mark.parametrize("name", AGGREGATION_JOBS)
def test_results_match_sql_with_many_partitions(spark, tangled_dir, name):
    job = catalog.discover_jobs()[name]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "50"}):
        assert_matches_sql(job(spark, tangled_dir), job, tangled_dir)

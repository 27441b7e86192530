"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from limitwatch import catalog
from limitwatch.runtime import session_settings
from limitwatch.sources import row_sets
from limitwatch.sources.feeds import read_feed
from limitwatch.sources.schemas import LOGS
from limitwatch.sources.store import StoredTable
from limitwatch.streaming import (
    alerts,
    approval_rates,
    call_feed,
    overdue_letters,
    sinks,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    stopped_at_commit,
    write_tables,
)
from tests.tangled import generate_messy_campaign

STREAMING_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("stream_")
}
CAMPAIGN = generate_messy_campaign(seed=3)


def list_committed_batches(output_dir: Path) -> list[Path]:
    return sorted(
        output_dir.glob("*/checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = list_committed_batches(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOBS.values(), ids=STREAMING_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, job):
    data, out = tmp_path / "data", tmp_path / "out"
    job(
        spark,
        append_to_tables(data, CAMPAIGN | {name: CAMPAIGN[name][::2] for name in LOGS}),
        out,
    )
    remove_last_commit(out)
    append_to_tables(
        data, {name: CAMPAIGN[name][1::2] + CAMPAIGN[name][:40] for name in LOGS}
    )
    assert_matches_sql(job(spark, data, out), job, data)


def test_backfill_runs_in_multiple_batches_and_resumes(spark, tangled_dir, tmp_path):
    job = call_feed.run_stream_daily_responders
    with stopped_at_commit("table", 2):
        job(spark, tangled_dir, tmp_path)
    assert len(list_committed_batches(tmp_path)) == 1
    assert_matches_sql(job(spark, tangled_dir, tmp_path), job, tangled_dir)
    assert len(list_committed_batches(tmp_path)) == 3


def test_idle_account_becomes_overdue_and_clears_when_letter_arrives(spark, tmp_path):
    def run_batch(decision=(), letter=()):
        data = append_to_tables(
            tmp_path / "data", {"decision": decision, "letter": letter}
        )
        return overdue_letters.run_stream_overdue_letters(spark, data, tmp_path / "out")

    day = date(2024, 1, 1)
    assert_same_rows(run_batch(decision=[(1, "AP", day, datetime(2024, 1, 11))]), [])
    unrelated_letter = (2, "AE001", "English", day, datetime(2024, 1, 12))
    assert_same_rows(run_batch(letter=[unrelated_letter]), [(1, "AP", day, 11)])
    late_decision = (2, "AP", day, datetime(2024, 1, 2))
    late_letter = (1, None, None, day, datetime(2024, 1, 2))
    assert_same_rows(run_batch([late_decision], [late_letter]), [])


def test_limit_mismatch_alert_is_deferred_until_approval(spark, tmp_path):
    data, out = tmp_path / "data", tmp_path / "out"
    offer = (1, Decimal(1000), Decimal(500))
    wrong_change = (1, Decimal(1400))
    correct_change = (1, Decimal(1500))
    append_to_tables(
        data,
        {
            "base": [offer],
            "decision": [(1, "DL", None)],
            "change_record": [wrong_change],
        },
    )
    assert alerts.run_stream_limit_mismatch_alerts(spark, data, out).isEmpty()
    append_to_tables(
        data, {"decision": [(1, "AP", None)] * 2, "change_record": [correct_change]}
    )
    alerts_df = alerts.run_stream_limit_mismatch_alerts(spark, data, out)
    assert_same_rows(alerts_df, [(1, 1500, 1400, 100)])


def test_limit_alerts_read_each_table_once_per_batch(spark, tmp_path, monkeypatch):
    data, out = tmp_path / "data", tmp_path / "out"
    append_to_tables(
        data, {"base": [(account, Decimal(1000), Decimal(500)) for account in (1, 2)]}
    )
    append_to_tables(
        data, {"decision": [(1, "AP", None)], "change_record": [(1, Decimal(1400))]}
    )
    alerts.run_stream_limit_mismatch_alerts(spark, data, out)
    original_read = row_sets.DeduplicatedTable._stored
    read_counts = Counter()

    def count_reads(table):
        read_counts[Path(table._folder.path).name] += 1
        return original_read(table)

    monkeypatch.setattr(row_sets.DeduplicatedTable, "_stored", count_reads)
    append_to_tables(
        data, {"decision": [(2, "AP", None)], "change_record": [(2, Decimal(1600))]}
    )
    alerts_df = alerts.run_stream_limit_mismatch_alerts(spark, data, out)
    assert_same_rows(alerts_df, [(1, 1500, 1400, 100), (2, 1500, 1600, -100)])
    # The alerts table is read a second time to return the job's result.
    assert read_counts == {"approved": 1, "wrong_limits": 1, "table": 2}


@pytest.mark.parametrize("unwritten", ["table", "approved", "wrong_limits"])
def test_limit_alerts_handle_nulls_duplicates_and_failure_between_table_writes(
    spark, tmp_path, monkeypatch, unwritten
):
    data = tmp_path / "data"
    out = tmp_path / "out"
    job = alerts.run_stream_limit_mismatch_alerts
    offers = [(account, Decimal(1000), Decimal(500)) for account in (1, 1, 2, 3, None)]
    logs = {
        "decision": [(account, "AP", None) for account in (1, 1, 2, 4, None)]
        + [(3, None, None)],
        "change_record": [(account, Decimal(1400)) for account in (1, 1, 3, 4, None)]
        + [(2, None)],
    }
    append_to_tables(
        data,
        logs | {"base": [*offers, (1, Decimal(1000), Decimal(400)), (4, None, None)]},
    )
    original_add_files = row_sets.add_files

    def write_or_fail(df, folder, split_by=None):
        if Path(folder.path).name == unwritten:
            raise Stopped
        original_add_files(df, folder, split_by)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(row_sets, "add_files", write_or_fail)
        job(spark, data, out)
    assert_same_rows(job(spark, data, out), [(1, 1500, 1400, 100)])
    changes = [(account, Decimal(1400)) for account in (1, 2)]
    append_to_tables(
        data, {"decision": [(1, "AP", None), (3, "AP", None)], "change_record": changes}
    )
    assert_same_rows(
        job(spark, data, out), [(account, 1500, 1400, 100) for account in (1, 2, 3)]
    )
    for name, accounts in {"approved": [1, 2, 3, 4], "wrong_limits": [1, 2, 3]}.items():
        state_df = spark.read.parquet(f"{out}/limit_alerts/{name}")
        assert sorted(row.acct_num for row in state_df.collect()) == accounts


def test_running_query_picks_up_new_files_without_changing_session_config(
    spark, tmp_path
):
    data = tmp_path / "data"
    query_dir = str(tmp_path / "monitor")
    day = date(2024, 1, 1)
    append_to_tables(data, {"call_record": [(1, day)]})
    calls_df = read_feed(
        spark, data, "call_record", ["acct_num", "call_date"], query_dir
    )
    query = call_feed.start_daily_responders(calls_df, query_dir, every="1 second")
    try:
        assert all(
            spark.conf.get(key, None) is None for key in sinks.ROCKSDB_STATE_SETTINGS
        )
        query.processAllAvailable()
        # Stage the file and then move it in, so the query never reads a partial file.
        append_to_tables(tmp_path, {"call_record": [(1, day), (2, day)]})
        (staged_file,) = (tmp_path / "call_record.parquet").iterdir()
        staged_file.rename(data / "call_record.parquet" / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(call_feed.read_daily_responders(spark, query_dir), [(day, 2, 3)])


def test_heavily_duplicated_calls_are_deduplicated_into_one_file_per_month(
    spark, tmp_path
):
    rows = [call[:4] for call in CAMPAIGN["call_record"]]
    data = append_to_tables(
        tmp_path / "data", {"call_record": rows + rows[:1] * 30_000}
    )
    assert_same_rows(
        call_feed.run_stream_land_calls(spark, data, tmp_path / "out"), set(rows)
    )
    partition_dirs = list(tmp_path.glob("out/landed_calls/table/*"))
    assert partition_dirs and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )


def test_late_call_avoids_full_partition_scan(spark, tmp_path, monkeypatch):
    data, out = tmp_path / "data", tmp_path / "out"
    calls = [(n, date(2024, 1, 1 + n % 31), 60, None) for n in range(100_000)]
    call_feed.run_stream_land_calls(
        spark, append_to_tables(data, {"call_record": calls}), out
    )
    original_add_files = row_sets.add_files
    scan_row_counts = []

    def record_scan_metrics(df, *args):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scan_row_counts.append(leaf.metrics().apply("numOutputRows").value())
        original_add_files(df, *args)

    monkeypatch.setattr(row_sets, "add_files", record_scan_metrics)
    append_to_tables(
        data,
        {"call_record": [calls[14], (-1, date(2024, 1, 15), 60, None), (None,) * 4]},
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            call_feed.run_stream_land_calls(spark, data, out).count() == len(calls) + 2
        )
    assert 0 < sum(scan_row_counts) < len(calls) / 2


def test_redelivered_calls_with_nulls_and_boundary_dates_are_deduplicated(
    spark, tmp_path
):
    days = [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1970, 1, 1),
        date(9999, 12, 31),
    ]
    calls = list(product([1, None], days, [60, None], ["", None]))
    for batch in (calls[::3], [], calls * 2, calls):
        data = append_to_tables(
            tmp_path / "data", {"call_record": [(*call, None) for call in batch]}
        )
        landed_df = call_feed.run_stream_land_calls(spark, data, tmp_path / "out")
    assert_same_rows(landed_df, calls)


def test_single_file_log_allows_appends_but_rejects_truncation(spark, tmp_path):
    day = date(2024, 1, 1)

    def run_with_callers(*callers: int):
        data = write_tables(
            tmp_path / "data", {"call_record": [(n, day) for n in callers]}
        )
        return call_feed.run_stream_daily_responders(spark, data, tmp_path / "out")

    assert_same_rows(run_with_callers(1), [(day, 1, 1)])
    assert_same_rows(run_with_callers(1, 1, 2, 3), [(day, 3, 4)])
    with pytest.raises(RuntimeError, match="has lost rows"):
        run_with_callers(2, 3)


def test_feed_columns_are_cast_to_declared_types(spark, tmp_path):
    source_df = spark.range(3).selectExpr(
        "int(id) AS acct_num", "'2024-01-01' AS call_date"
    )
    source_df.write.parquet(f"{tmp_path}/call_record.parquet")
    counts_df = call_feed.run_stream_daily_responders(spark, tmp_path, tmp_path / "out")
    assert_same_rows(counts_df, [(date(2024, 1, 1), 3, 3)])


def test_rejects_sink_table_from_different_checkpoint(spark, tangled_dir, tmp_path):
    StoredTable(spark, tmp_path / "weekly_rates/table").replace(
        spark.range(1), batch_id=5
    )
    with pytest.raises(StreamingQueryException, match="holds batches up to 5"):
        approval_rates.run_stream_approval_rates(spark, tangled_dir, tmp_path)

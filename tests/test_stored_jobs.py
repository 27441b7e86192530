"""Tests that jobs writing output can be interrupted and rerun without data loss or duplicates."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from limitwatch.operators.monitoring import run_monitoring_report
from limitwatch.plans import exports, extracts, publish, refresh
from limitwatch.plans.audit_run import RESULTS, run_campaign_audit
from limitwatch.plans.clean_letters import run_standardize_letters
from limitwatch.plans.current_decisions import (
    current_decisions,
    run_upsert_current_decisions,
)
from limitwatch.plans.offer_updates import read_current_offers, run_merge_base_updates
from limitwatch.sources.schemas import AUDITED_TABLES, TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import SchemaError
from tests.support import (
    assert_matches,
    assert_matches_sql,
    assert_same_rows,
    append_to_tables,
    stopped_at_commit,
    write_tables,
)
from tests.tangled import generate_messy_campaign

CAMPAIGN = generate_messy_campaign(seed=2)


@pytest.fixture
def data(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_audit_recomputes_when_source_changes(spark, data, out):
    run_campaign_audit(spark, append_to_tables(data, CAMPAIGN), out)
    append_to_tables(data, {"letter": CAMPAIGN["letter"]})
    assert_matches_sql(run_campaign_audit(spark, data, out), run_campaign_audit, data)


def test_audit_writes_nothing_when_column_is_missing(spark, data, out):
    write_tables(data, CAMPAIGN | {"letter": [row[:3] for row in CAMPAIGN["letter"]]})
    with pytest.raises(SchemaError, match="letter_trigger_date"):
        run_campaign_audit(spark, data, out)
    assert not out.exists()


def test_republishing_month_preserves_other_partitions(spark, tangled_dir, out):
    totals = publish.run_publish_monitoring_report(spark, tangled_dir, out).collect()
    published_dir = out / "published_report"
    files_before = list_files(published_dir)
    with stopped_at_commit("published_report", 2):
        publish.run_publish_monitoring_report(spark, tangled_dir, out, ["2024-01"])
    assert list_files(published_dir) == files_before

    rerun_df = publish.run_publish_monitoring_report(
        spark, tangled_dir, out, ["2024-01"]
    )
    assert_same_rows(rerun_df, totals)
    assert {file.parent.name for file in files_before ^ list_files(published_dir)} == {
        "decision_month=2024-01"
    }
    direct_read_df = spark.read.parquet(str(published_dir)).drop("decision_month")
    assert_matches_sql(direct_read_df, run_monitoring_report, tangled_dir)


def test_refresh_includes_rows_at_or_before_watermark(spark, data, out):
    day = date(2024, 9, 5)
    load_time = datetime(2024, 9, 6)
    limit = Decimal(1000)

    def refresh_missing_letters(batch: dict) -> set[int]:
        report_df = refresh.run_refresh_monitoring_report(
            spark, append_to_tables(data, batch), out
        )
        return {
            row.acct_num
            for row in report_df.where("missing_letter_flag = '1'").collect()
        }

    def make_letter_batch(account: int, loaded_at: datetime) -> dict:
        return {"letter": [(account, "AE001", "English", day, loaded_at)]}

    offers = {
        "base": [(account, limit, limit) for account in (1, 2, 3)],
        "change_record": [],
    }
    decisions = {"decision": [(account, "AP", day, load_time) for account in (1, 2, 3)]}
    assert refresh_missing_letters(
        offers | decisions | make_letter_batch(1, load_time)
    ) == {2, 3}
    assert refresh_missing_letters(make_letter_batch(2, load_time)) == {3}
    assert refresh_missing_letters(make_letter_batch(3, datetime(2024, 1, 1))) == set()


def test_offer_updates_are_merged_across_restarts_and_batches(spark, data, out):
    updates = CAMPAIGN["base_update"]
    append_to_tables(
        data, CAMPAIGN | {"base_update": [row for row in updates if row[0] < 150]}
    )
    with stopped_at_commit("offer_list", 3):
        run_merge_base_updates(spark, data, out)
    assert (
        not read_current_offers(spark, out)
        .where("last_update_id IS NOT NULL")
        .isEmpty()
    )

    append_to_tables(data, {"base_update": updates})
    assert_matches_sql(
        run_merge_base_updates(spark, data, out, 2), run_merge_base_updates, data
    )
    quarantined_df = StoredTable(spark, out / "unknown_updates").read()
    assert_same_rows(
        quarantined_df, [row for row in updates if row[2] not in ("upsert", "delete")]
    )


def test_stale_upsert_does_not_undo_delete(spark, data, out):
    # IDs this large cannot be represented exactly as floats.
    first_id, amount = 2**62 + 1, Decimal(100)
    delete = (first_id, 1, "delete", None, None, datetime(2024, 2, 1))
    append_to_tables(data, {"base": [], "base_update": [delete]})
    run_merge_base_updates(spark, data, out)
    late_upserts = [
        (first_id + n, n, "upsert", amount, None, datetime(2024, 1, 1)) for n in (1, 2)
    ]
    offers_df = run_merge_base_updates(
        spark, append_to_tables(data, {"base_update": late_upserts}), out
    )
    assert_same_rows(offers_df, [(2, amount, None, first_id + 2)])


@pytest.mark.parametrize("after", [False, True])
def test_decisions_are_counted_once_after_restart(spark, tangled_dir, out, after):
    with stopped_at_commit("current_decisions", 2, after=after):
        run_upsert_current_decisions(spark, tangled_dir, out, batches=4)
    assert not current_decisions(spark, out).read().isEmpty()
    for _ in range(2):
        current_df = run_upsert_current_decisions(spark, tangled_dir, out, batches=1)
    assert_matches_sql(current_df, run_upsert_current_decisions, tangled_dir)
    invalid_sql = (
        "FROM decision WHERE acct_decision_id IS NULL OR decision_status IS NULL"
    )
    assert_matches(
        StoredTable(spark, out / "unusable_decisions").read(), invalid_sql, tangled_dir
    )


def test_decisions_at_or_before_watermark_are_counted_once(spark, data, out):
    load_time = datetime(2024, 1, 9)
    approval = (1, "AP", date(2024, 1, 1), load_time)
    invalid_row = (None, "AP", None, load_time)
    at_watermark = [
        approval,
        invalid_row,
        (1, "DL", date(2024, 1, 2), load_time),
        (2, "AP", None, load_time),
    ]
    before_watermark = [(3, "AP", None, datetime(2024, 1, 1))]
    for batch, expected_layers in (
        ([approval, invalid_row], 1),
        (at_watermark, 2),
        ([], 2),
        (before_watermark, 1),
    ):
        current_df = run_upsert_current_decisions(
            spark, append_to_tables(data, {"decision": batch}), out, 1
        )
        assert_matches_sql(current_df, run_upsert_current_decisions, data)
        assert len(current_decisions(spark, out).folders) == expected_layers
    assert_same_rows(
        StoredTable(spark, out / "unusable_decisions").read(), [invalid_row] * 2
    )


def test_load_allows_line_id_reuse_across_files_but_rejects_modified_lines(
    spark, data, out
):
    def load(file_name: str, text: str):
        lines = [
            (1, file_name, "change_record", 2, text),
            (2, file_name, "change_record", 3, "?"),
        ]
        loaded_df = extracts.run_load_extracts(
            spark, write_tables(data, {"extract_line": lines}), out
        )
        return loaded_df.select("line_id", "acct_num")

    load("jan.csv", "11,100")
    assert_same_rows(
        load("feb.csv", "22,200"), [(1, 11), (2, None), (1, 22), (2, None)]
    )
    files_before = list_files(out)
    with pytest.raises(ValueError, match="line 1 of jan.csv"):
        load("jan.csv", "11,999")
    assert list_files(out) == files_before


def test_extract_load_can_be_rerun_after_failure(spark, data, out):
    lines = CAMPAIGN["extract_line"]
    with stopped_at_commit("letter", 1):
        extracts.run_load_extracts(
            spark, append_to_tables(data, {"extract_line": lines[:300]}), out
        )
    loaded_df = extracts.run_load_extracts(
        spark, append_to_tables(data, {"extract_line": lines[300:]}), out
    )
    assert_matches_sql(loaded_df, extracts.run_load_extracts, data)

    for feed in AUDITED_TABLES:
        stored_df = (
            extracts.open_loaded_table(spark, out, feed)
            .read()
            .drop(*extracts.LINE_COLUMNS)
        )
        assert stored_df.schema == TABLES[feed].schema(*TABLES[feed].required)
    rejected = (
        extracts.open_loaded_table(spark, out, extracts.QUARANTINE).read().collect()
    )
    assert rejected and all(
        row[:5] == lines[row.line_id] and row.reject_reason for row in rejected
    )


def test_clean_and_rejected_letters_are_written_to_separate_tables(
    spark, tangled_dir, out
):
    letters_df = run_standardize_letters(spark, tangled_dir, out)
    is_valid = F.col("reject_reason").isNull()
    clean_df = StoredTable(spark, out / "clean_letters").read()
    assert_same_rows(clean_df, letters_df.where(is_valid).drop("reject_reason"))
    assert_same_rows(
        StoredTable(spark, out / "rejected_letters").read(), letters_df.where(~is_valid)
    )


def test_resend_list_overwrites_previous_export(spark, tangled_dir, data, out):
    exports.run_export_resend_list(spark, tangled_dir, out)
    assert len(list(out.glob("resend_list/*"))) == 2
    write_tables(data, {"letter": [(5, "RE001", "French", date(2024, 1, 2))]})
    exports.run_export_resend_list(spark, data, out)

    (partition_dir,) = out.glob("resend_list/*")
    (file,) = partition_dir.glob("*.csv")
    assert partition_dir.name == "language=French"
    assert (
        file.read_text()
        == "account_number,resend_code,last_wrong_date\n5,RE002,2024-01-02\n"
    )


def test_reminders_do_not_fall_back_to_older_offer(spark, data, out):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 1, 15)
    limit = Decimal(1000)
    offers = [
        (1, limit, limit, old_date),
        (2, limit, limit, old_date),
        (2, limit, Decimal(0), new_date),
    ]
    write_tables(data, {"base": offers, "call_record": [], "decision": []})
    assert_same_rows(
        exports.run_export_reminder_list(spark, data, out), [(1, old_date, 1000, 2000)]
    )
    assert [path.name for path in out.glob("reminder_list/*")] == [
        "offer_date=2024-01-01"
    ]
    invalid_df = StoredTable(spark, out / "unusable_offers").read()
    assert_same_rows(invalid_df.select("acct_num", "problem"), [(2, "no_amount")])

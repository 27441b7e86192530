"""Tests for the follow-up analyses: hand-computed results on synthetic accounts, and invariants."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from limitwatch import catalog
from limitwatch.runtime import map_concurrently
from tests.support import assert_same_rows, write_tables
from tests.tangled import generate_messy_campaign

LOAD_TIME = datetime(2024, 6, 1)


def jan(day: int) -> date:
    return date(2024, 1, day)


def offer(
    account: int, amount: int = 500, segment: str | None = None, risk: int | None = None
):
    """Build an offer row with a current credit limit of 1,000."""
    return account, Decimal(1000), Decimal(amount), jan(1), segment, None, None, risk


def approval(account: int, day: date | None = jan(2)):
    return account, "AP", day


def change(account: int, limit: int | str, day: date | None = jan(3)):
    return account, Decimal(limit), day, LOAD_TIME


def letter(
    account: int, day: date | None, code: str = "AE001", language: str = "English"
):
    return account, code, language, day


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: catalog.discover_jobs()[name](
        spark, write_tables(tmp_path, tables)
    )


def test_limit_error_exposure(run):
    exposure_df = run(
        "limit_error_exposure",
        base=[offer(1), offer(1), offer(2), offer(2, 300), offer(3), offer(4)],
        decision=[approval(1), approval(2), approval(3), (4, "DL", jan(2))],
        change_record=[
            change(1, 1500),
            change(2, 1400),
            change(3, "1500.01", None),
            change(4, 9),
        ],
    )
    # Account 2's new limit is 100 below one offered limit and 100 above the other.
    null_month_row = (None, 1, 0, 1, Decimal("500.01"), 0, Decimal("0.01"))
    assert_same_rows(
        exposure_df, [("2024-01", 3, 1, 1, 1300, 100, 100), null_month_row]
    )


def test_limit_error_corrections(run):
    corrected = [change(1, 1500, jan(2)), change(1, 1400), change(1, 1500, jan(8))]
    regressed = [change(2, 1400), change(2, 1500), change(2, 1600, jan(9))]
    other_changes = [change(3, 1), change(3, 1500, None), change(4, 1400)]
    corrections_df = run(
        "limit_error_corrections",
        base=[*map(offer, (1, 2, 3, 4)), offer(4, 400)],
        decision=[*map(approval, (1, 2, 3, 4))],
        change_record=[*corrected, *regressed, *other_changes],
    )
    expected = [
        (1, jan(3), jan(8), 5, 1500, False),
        (2, jan(3), jan(3), 0, 1600, True),
        (3, jan(3), None, None, 1, True),
    ]
    assert_same_rows(corrections_df, expected)


def test_account_audit_summary(run):
    summary_df = run(
        "account_audit_summary",
        base=[offer(1), offer(2), offer(2, 400), offer(3), offer(None)],
        decision=[approval(1), approval(2), approval(9)],
        letter=[letter(1, jan(2)), letter(2, jan(1)), letter(2, jan(5), "AE002")],
        change_record=[change(1, 1500), change(2, 1500), change(3, 1)],
    )
    expected = [
        (1, 1, 1, 1, 1, False, False, False, False),
        (2, 2, 1, 2, 1, True, True, True, False),
        (3, 1, 0, 0, 1, False, True, False, True),
    ]
    assert_same_rows(summary_df, expected)


def test_decision_letter_match(run):
    appealed = [(1, "DL", jan(5)), (1, "PN", jan(5)), approval(1, jan(9))]
    matches_df = run(
        "decision_letter_match",
        decision=[*appealed, approval(2), (2, None, jan(7))],
        letter=[letter(1, day) for day in (jan(4), jan(7), jan(7), jan(9), None)],
    )
    expected = [
        (1, jan(5), jan(9), 2, jan(7), 2),
        (1, jan(9), None, 1, jan(9), 0),
        (2, jan(2), None, 0, None, None),
    ]
    assert_same_rows(matches_df, expected)


def test_approval_rate_cube(run):
    cube_df = run(
        "approval_rate_cube",
        base=[
            offer(1, segment="travel", risk=749),
            offer(2, risk=700),
            offer(3, risk=300),
        ],
        decision=[
            approval(1),
            (1, "DL", jan(1)),
            approval(2),
            (2, "ap", jan(3)),
            approval(9),
        ],
    )
    metrics = {
        (0, "travel"): (2, 1, 0.5, 0.5),
        (0, None): (2, 1, 0.5, 0),
        (4, None): (4, 2, 0.5, 0.25),
    }
    expected = [
        (segment_bit + band_bit + month_bit, segment, band, month, *values)
        for (segment_bit, segment), values in metrics.items()
        for band_bit, band in ((0, 700), (2, None))
        for month_bit, month in ((0, "2024-01"), (1, None))
    ]
    assert_same_rows(cube_df, expected)


def test_limit_error_causes(run):
    limits = [1500, 1000, 2000, 500, 15000, "1499.99", 1234]
    causes_df = run(
        "limit_error_causes",
        base=[*map(offer, range(8))],
        decision=[*map(approval, range(7))],
        change_record=[
            *map(change, range(7), limits),
            change(1, 1000, jan(9)),
            change(7, 1000),
        ],
    )
    amount_by_cause = dict(
        raised_twice=500, offer_only=1000, tenfold=13500, cents="0.01", other=266
    )
    expected = [
        (cause, 1, 1, jan(3), jan(3), Decimal(amount))
        for cause, amount in amount_by_cause.items()
    ]
    assert_same_rows(causes_df, [*expected, ("not_raised", 2, 1, jan(3), jan(9), 1000)])


def test_wrong_limit_spike_days(run):
    errors_by_day = {jan(1): 1, jan(2): 5, jan(3): 9, date(2024, 3, 1): 10}
    daily_df = run(
        "wrong_limit_spike_days",
        base=[*map(offer, range(10))],
        decision=[*map(approval, range(10))],
        change_record=[
            change(account, 1 if account < error_count else 1500, day)
            for day, error_count in errors_by_day.items()
            for account in range(10)
        ],
    )
    # The third day's error rate is exactly three times its baseline; the last day has no baseline.
    expected = [
        (jan(1), 10, 1, 0.1, None, False),
        (jan(2), 10, 5, 0.5, 0.1, True),
        (jan(3), 10, 9, 0.9, 0.3, False),
        (date(2024, 3, 1), 10, 10, 1.0, None, False),
    ]
    assert_same_rows(daily_df, expected)


def test_audit_across_reissues(run):
    summary_df = run(
        "audit_across_reissues",
        account_reissue=[(1, 2), (2, 3), (7, 7)],
        base=[offer(1), offer(7)],
        decision=[approval(2)],
        letter=[letter(3, jan(4))],
        change_record=[change(3, 1400)],
    )
    reissued_row = (3, 1, 1, 1, 1, True, False, False, False)
    assert_same_rows(
        summary_df, [reissued_row, (7, 1, 0, 0, 0, False, True, False, True)]
    )


def test_hidden_wrong_letters(run):
    not_hidden = [("AE001", "French"), ("ae002", "french")]
    variants = [("ae001", "French"), ("RE002", " ENGLISH"), *not_hidden]
    hidden_df = run(
        "hidden_wrong_letters", letter=[letter(1, jan(1), *pair) for pair in variants]
    )
    expected = [
        (1, jan(1), "ae001", "French", "AE002"),
        (1, jan(1), "RE002", " ENGLISH", "RE001"),
    ]
    assert_same_rows(hidden_df, expected)


def collect_job_results(spark, data_dir: str, *job_names: str) -> list[list]:
    return map_concurrently(
        spark,
        lambda name: catalog.discover_jobs()[name](spark, data_dir).collect(),
        job_names,
    )


def test_duplicate_input_rows_do_not_change_findings(spark, tangled_dir, tmp_path):
    duplicated_tables = {
        name: rows + rows[::3] for name, rows in generate_messy_campaign(seed=1).items()
    }
    error_jobs = [
        f"limit_error_{name}" for name in ("exposure", "corrections", "causes")
    ]
    job_names = ["account_audit_summary", *error_jobs]
    expected_summary, *expected_results = collect_job_results(
        spark, tangled_dir, *job_names
    )
    actual_summary, *actual_results = collect_job_results(
        spark, write_tables(tmp_path, duplicated_tables), *job_names
    )
    assert {(row[0], *row[5:]) for row in expected_summary} == {
        (row[0], *row[5:]) for row in actual_summary
    }
    for expected, actual in zip(expected_results, actual_results):
        assert_same_rows(actual, expected)


def test_subtotals_reconcile_and_letters_are_not_double_counted(spark, tangled_dir):
    cube, matches = collect_job_results(
        spark, tangled_dir, "approval_rate_cube", "decision_letter_match"
    )
    assert (
        len(
            {sum(row.decisions for row in cube if row.rolled_up == n) for n in range(8)}
        )
        == 1
    )
    matched_counts = Counter(
        row.acct_decision_id for row in matches for _ in range(row.letters)
    )
    assert matched_counts <= Counter(
        row[0] for row in generate_messy_campaign(seed=1)["letter"]
    )


def test_standalone_checks_and_monitoring_report_flag_same_accounts(spark, tangled_dir):
    job_names = "limit_mismatches", "limit_mismatch_amounts", "wrong_language_letters"
    report, *check_results = collect_job_results(
        spark, tangled_dir, "monitoring_report", *job_names
    )
    mismatch_accounts, amount_accounts, letter_accounts = (
        {row.acct_num for row in rows} for rows in check_results
    )
    assert (
        mismatch_accounts
        == amount_accounts
        == {row.acct_num for row in report if row.mismatch_flag == "1"}
    )
    decided_rows = [row for row in report if row.decision_status is not None]
    assert letter_accounts and letter_accounts == {
        row.acct_num for row in decided_rows if row.wrong_letter_flag == "1"
    }


def test_filtered_reports_are_subsets_of_full_reports(spark, tangled_dir):
    job_names = (
        "letter_timing_decided",
        "letter_timing_all",
        "daily_responders",
        "daily_call_volume",
    )
    decided_rows, all_rows, responders, calls = collect_job_results(
        spark, tangled_dir, *job_names
    )
    assert_same_rows(
        decided_rows, [row for row in all_rows if row.decision_status is not None]
    )
    assert Counter(dict(responders)) <= Counter(dict(calls))

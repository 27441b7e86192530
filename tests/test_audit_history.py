"""Test that the audit history tracks daily loads and supports partial backfills."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from limitwatch.plans.audit_history import run_backfill_audit_history
from limitwatch.sources.store import StoredTable
from tests.support import assert_same_rows, append_to_tables, stopped_at_commit

DECISION_DATE = date(2024, 1, 1)


def end_of_day(day: int) -> datetime:
    return datetime(2024, 1, day, 23, 59, 59, 999999)


def history(counts_by_day: dict[int, tuple]) -> list[tuple]:
    return [(date(2024, 1, day), *counts) for day, counts in counts_by_day.items()]


CAMPAIGN = {
    "base": [
        (1, D(1000), D(500)),
        (1, D(1000), D(500)),
        (2, D(1000), D(500)),
        (None, None, None),
    ],
    "decision": [
        (1, "AP", DECISION_DATE, end_of_day(1)),
        (9, "AP", DECISION_DATE, end_of_day(1)),
    ]
    * 2,
    "change_record": [
        (1, D(1400), DECISION_DATE, end_of_day(2)),
        (None, None, None, end_of_day(5)),
    ],
    "letter": [(1, "AE001", "French", DECISION_DATE, end_of_day(3))],
}
# Account counts per day: decided, approved, mismatched, missing letter, wrong letter, unnotified.
EXPECTED_INITIAL = {
    1: (1, 1, 0, 2, 0, 1),
    2: (1, 1, 1, 2, 0, 1),
    3: (1, 1, 1, 1, 1, 0),
    5: (1, 1, 1, 1, 1, 0),
}
LATE_ROWS = {"decision": [(2, "DL", DECISION_DATE, end_of_day(2))]}
EXPECTED_WITH_LATE_ROWS = EXPECTED_INITIAL | {
    2: (2, 1, 1, 2, 0, 2),
    3: (2, 1, 1, 1, 1, 1),
    5: (2, 1, 1, 1, 1, 1),
}


def test_late_arriving_row_only_affects_backfilled_days(spark, tmp_path):
    data_dir = append_to_tables(tmp_path / "data", CAMPAIGN)
    out_dir = tmp_path / "out"
    assert_same_rows(
        run_backfill_audit_history(spark, data_dir, out_dir), history(EXPECTED_INITIAL)
    )

    append_to_tables(tmp_path / "data", LATE_ROWS)
    expected_partial = history(EXPECTED_INITIAL | {3: EXPECTED_WITH_LATE_ROWS[3]})
    partial_backfill = run_backfill_audit_history(
        spark, data_dir, out_dir, "2024-01-03", "2024-01-03"
    )
    assert_same_rows(partial_backfill, expected_partial)

    with stopped_at_commit("audit_history", 3):
        run_backfill_audit_history(spark, data_dir, out_dir)
    assert_same_rows(
        StoredTable(spark, out_dir / "audit_history").read(), expected_partial
    )
    assert_same_rows(
        run_backfill_audit_history(spark, data_dir, out_dir),
        history(EXPECTED_WITH_LATE_ROWS),
    )


def test_rejects_reversed_date_range(spark, empty_dir):
    with pytest.raises(ValueError, match="is after"):
        run_backfill_audit_history(
            spark, empty_dir, first_day="2024-02-01", last_day="2024-01-01"
        )

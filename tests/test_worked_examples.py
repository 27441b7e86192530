"""Test the audit against hand-calculated results for 12 synthetic accounts, one per scenario."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from limitwatch import catalog
from limitwatch.operators import decisions, limits, monitoring, skew
from limitwatch.operators.accounts import get_account_column
from limitwatch.runtime import session_settings
from limitwatch.sources.tables import read_tables
from tests.support import LARGE_TABLE_CONF, assert_same_rows, table, write_tables


def jan(day: int) -> date:
    return date(2024, 1, day)


# Scenarios by account number:
# 1 no issues, three calls        5 wrong language, next month     9 two letters, one wrong
# 2 limit too low                 6 letter a day early, declined  10 null status, wrong language
# 3 too high and wrong language   7 letter in the previous year   11 duplicate decision
# 4 approved, no change or letter 8 never responded               12 null decision date
# Account 99 has no offer in the base table. Only the columns that the audit requires are present.
OFFERS = {2: (2000, 500), 3: (3000, 1000)}
NEW_LIMITS = {
    1: 1500,
    2: 2000,
    3: "4250.50",
    6: 1200,
    7: 1500,
    8: 1100,
    9: 1500,
    12: 1500,
}
CAMPAIGN = {
    "base": [(n, *map(Decimal, OFFERS.get(n, (1000, 500)))) for n in range(1, 13)],
    "change_record": [(n, Decimal(limit)) for n, limit in NEW_LIMITS.items()],
    "call_record": [
        (1, jan(8)),
        (1, jan(8)),
        (1, jan(9)),
        (2, jan(8)),
        (3, jan(9)),
        (4, None),
        (None, jan(9)),
    ],
    "decision": [
        (1, "AP", jan(10)),
        (2, "AP", jan(10)),
        (3, "AP", jan(11)),
        (4, "AP", jan(11)),
        (5, "DL", jan(15)),
        (6, "DL", jan(20)),
        (7, "AP", jan(2)),
        (9, "AP", jan(12)),
        (10, None, jan(12)),
        (11, "DL", jan(13)),
        (11, "DL", jan(13)),
        (12, "AP", None),
        (99, "AP", date(2024, 2, 5)),
    ],
    "letter": [
        (1, "AE001", "English", jan(10)),
        (2, "AE002", "French", jan(12)),
        (3, "AE001", "French", jan(12)),
        (5, "RE002", "English", date(2024, 2, 1)),
        (6, "RE001", "English", jan(19)),
        (7, "AE001", "English", date(2023, 12, 31)),
        (9, "AE002", "English", jan(13)),
        (9, "AE001", "English", jan(20)),
        (10, "RE001", "French", jan(13)),
        (11, "AE001", "English", jan(14)),
        (12, "AE001", "Spanish", jan(14)),
        (99, "AE001", "English", jan(30)),
    ],
}

EXPECTED_METRICS = {
    "daily_call_volume": ("*", [(jan(8), 3), (jan(9), 2), (None, 1)]),
    "daily_responders": ("*", [(jan(8), 2), (jan(9), 2), (None, 1)]),
    "campaign_population": ("*", [(12,)]),
    "decision_rates": ("*", [("AP", 8, 8 / 13), ("DL", 3, 3 / 13), (None, 1, None)]),
    "approval_decline_rates": ("*", [(8 / 13, 4 / 13)]),
    "decision_rates_of_base": (
        "*",
        [("AP", 8, 8 / 12), ("DL", 3, 3 / 12), (None, 1, None)],
    ),
    "decision_coverage": ("*", [("AP", 7, 1.0), ("DL", 3, 1.0), (None, 1, 0.5)]),
    "limit_mismatches": (
        "acct_num should_up_to set_limit",
        [(2, 2500, 2000), (3, 4000, 4250.5)],
    ),
    "limit_mismatch_amounts": ("acct_num mismatch", [(2, 500), (3, -250.5)]),
    "wrong_language_letters": (
        "acct_num letter_code",
        [(3, "AE001"), (5, "RE002"), (9, "AE002")],
    ),
}
EXPECTED_ACCOUNTS = {
    "early_letters": [7, 99],
    "letter_timing_decided": [1, 2, 3, 4, 5, 6, 9, 9, 11, 11],
    "letter_timing_all": [1, 2, 3, 4, 5, 6, 8, 9, 9, 10, 11, 11],
}
# One token per row: the account number, then its flags in column order, with '-' for null.
EXPECTED_FLAGS = {
    "limit_flags": "1:- 2:1 3:1 4:- 7:- 9:- 12:-",
    "missing_letter_flags": "1:- 2:- 3:- 4:1 5:- 6:- 7:1 9:- 9:- 11:- 11:- 12:-",
    "wrong_letter_flags": "1:0 2:0 3:1 4:0 5:1 6:0 7:0 9:1 9:0 11:0 11:0 12:0",
    "monitoring_report": "1:000 2:100 3:101 4:010 5:001 6:010 7:010 8:010 9:001 9:000 10:011 "
    "11:000 11:000 12:010",
    "monitoring_report_composed": "1:--0 2:1-0 3:1-1 4:-10 5:--1 6:--0 7:-10 8:--- 10:--- 12:--0"
    + " 9:--1 9:--0" * 4
    + " 11:--0" * 8,
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), CAMPAIGN)


@pytest.mark.parametrize("name", EXPECTED_METRICS)
def test_job_returns_expected_metrics(spark, example_dir, name):
    columns, expected = EXPECTED_METRICS[name]
    assert_same_rows(
        catalog.discover_jobs()[name](spark, example_dir).select(*columns.split()),
        expected,
    )


@pytest.mark.parametrize("name", EXPECTED_ACCOUNTS)
def test_job_returns_expected_accounts(spark, example_dir, name):
    rows = catalog.discover_jobs()[name](spark, example_dir).collect()
    assert sorted(row[0] for row in rows) == EXPECTED_ACCOUNTS[name]


@pytest.mark.parametrize("name", EXPECTED_FLAGS)
def test_job_returns_expected_flags(spark, example_dir, name):
    report_df = catalog.discover_jobs()[name](spark, example_dir)
    flag_columns = [column for column in report_df.columns if column.endswith("_flag")]
    actual = [
        f"{row[0]}:" + "".join(row[c] or "-" for c in flag_columns)
        for row in report_df.collect()
    ]
    assert sorted(actual) == sorted(EXPECTED_FLAGS[name].split())


def test_rates_are_null_when_all_account_numbers_are_null(spark):
    decision_df = table(spark, "decision", [(None, "AP", None)])
    assert_same_rows(decisions.decision_rates(decision_df), [("AP", 0, None)])
    assert_same_rows(decisions.approval_decline_rates(decision_df), [(None, None)])


def test_supports_string_account_numbers(spark, example_dir):
    def with_string_accounts(df):
        return df.withColumn(
            get_account_column(df), F.concat(F.lit("A-"), get_account_column(df))
        )

    tables = read_tables(spark, example_dir, *monitoring.REPORT_TABLES)
    assert_same_rows(
        monitoring.monitoring_report(*map(with_string_accounts, tables)),
        with_string_accounts(monitoring.monitoring_report(*tables)),
    )


def test_preserves_extra_offer_columns_in_order(spark, example_dir):
    base_df, decision_df, letter_df, changes_df = read_tables(
        spark, example_dir, *monitoring.REPORT_TABLES
    )
    tags = F.create_map(F.lit("channel"), F.lit("mail")).alias("account_number")
    base_df = base_df.select(F.lit("north").alias("branch.name"), "*", tags)
    with session_settings(spark, LARGE_TABLE_CONF | {skew.ROWS_PER_SLICE_SETTING: "1"}):
        for report_df in (
            monitoring.monitoring_report(base_df, decision_df, letter_df, changes_df),
            monitoring.monitoring_report_composed(
                base_df, decision_df, letter_df, changes_df
            ),
            limits.limit_mismatches(base_df, decision_df, changes_df),
        ):
            assert report_df.columns[: len(base_df.columns)] == base_df.columns
            assert report_df.first()[0] == "north"


def test_raises_when_offer_column_collides_with_report_column(spark, example_dir):
    base_df, *log_dfs = read_tables(spark, example_dir, *monitoring.REPORT_TABLES)
    with pytest.raises(ValueError, match="Language"):
        monitoring.monitoring_report(
            base_df.withColumn("Language", F.lit("French")), *log_dfs
        )

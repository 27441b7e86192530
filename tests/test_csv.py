"""Test that CSV files round-trip losslessly and that malformed values fail the load."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from limitwatch.plans.csv_import import control_totals, run_import_csv_tables
from limitwatch.sources.csv_files import read_csv_table, write_csv_table
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import SchemaError, read_audited_tables
from tests.support import assert_same_rows, table

# Synthetic test data: characters that CSV readers tend to drop, trim or interpret as syntax.
SPECIAL_CHARS = "\",\\\n\r \tN#'\0\ufeff\u2028é🙂"


def test_special_characters_round_trip(spark, tmp_path):
    char_sequences = (
        chars
        for length in range(4)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    )
    texts = [None, "null", *map("".join, char_sequences)]
    loaded_at = datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [(n, text, text, None, loaded_at) for n, text in enumerate(texts)] + [
        (None,) * 5
    ]
    write_csv_table(table(spark, "letter", rows), tmp_path, "letter")
    assert_same_rows(read_csv_table(spark, tmp_path, "letter"), rows)


@pytest.mark.parametrize("campaign", ["tangled_dir", "empty_dir"])
def test_import_preserves_rows_and_schema(spark, tmp_path, request, campaign):
    tables = read_audited_tables(spark, request.getfixturevalue(campaign))
    for name, source_df in tables.items():
        write_csv_table(source_df, tmp_path / "csv", name)
    totals = run_import_csv_tables(spark, tmp_path / "csv", tmp_path / "out")
    assert_same_rows(totals, control_totals(tables))
    for name, source_df in tables.items():
        stored_df = StoredTable(spark, tmp_path / "out" / name).read()
        assert stored_df.dtypes == source_df.dtypes
        assert_same_rows(stored_df, source_df)


def test_control_totals(spark):
    day = date(2024, 1, 1)
    offers = [(1, Decimal("0.50"), None, day, "é🙂"), (1, Decimal(2), None, None, None)]
    totals = control_totals({"base": table(spark, "base", offers)})
    assert_same_rows(totals, [("base", 2, 1, day, day, Decimal("2.50"), 2)])


def test_read_accepts_custom_date_format_and_line_separator(spark, tmp_path):
    (tmp_path / "call_record.csv").write_bytes(
        b"Call_Date,ACCT_NUM\r\n31/01/2024,5\r\n"
    )
    calls = read_csv_table(
        spark, tmp_path, "call_record", dateFormat="dd/MM/yyyy", lineSep="\r\n"
    )
    assert calls.first().asDict() == {"call_date": date(2024, 1, 31), "acct_num": 5}


# Synthetic, deliberately malformed lines.
@pytest.mark.parametrize(
    "line",
    [
        "1,5.00,2024-02-30",
        "1,5.00,01/02/2024",
        "1,5.00,2024-01-02 noon",
        '1,"12,50",2024-01-02',
        "1,5.005,2024-01-02",
        "1,five,2024-01-02",
        "one,5.00,2024-01-02",
        "1,5.00",
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, line):
    header = "account_number,credit_limit_after,change_date"
    (tmp_path / "change_record.csv").write_text(
        f"{header}\n1,5.00,2024-01-02\n{line}\n"
    )
    changes = read_csv_table(spark, tmp_path, "change_record")
    with pytest.raises((Py4JJavaError, PySparkException)):
        changes.collect()


def test_read_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "call_record.csv").write_text("acct_num\n1\n")
    with pytest.raises(SchemaError, match="call_date is absent"):
        read_csv_table(spark, tmp_path, "call_record")

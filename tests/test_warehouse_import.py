"""Tests that files with mixed schemas are cast to the declared schema or no table is written."""

from datetime import date, datetime
from decimal import Decimal as D
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from limitwatch.plans.audit_run import run_campaign_audit
from limitwatch.plans.warehouse_import import run_import_warehouse_tables
from limitwatch.sources.schemas import AUDITED_TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import SchemaError
from tests.support import assert_same_rows, append_to_tables

DAY_FIRST_FORMAT = "dd/MM/yyyy"
LARGE_OFFER = (
    10**11,
    D("9999999999.99"),
    D("0.50"),
    date(1970, 1, 2),
    None,
    None,
    None,
    None,
)
DECISION = (7, "AP", date(2024, 2, 1), datetime(2024, 2, 3))


def add_file(data_dir: Path, table_name: str, file_stem: str, **columns) -> None:
    pq.write_table(
        pa.table(columns), data_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
    )


@pytest.fixture
def data_dir(tmp_path) -> Path:
    source_dir = tmp_path / "two warehouses"
    append_to_tables(
        source_dir, dict.fromkeys(AUDITED_TABLES, []) | {"base": [LARGE_OFFER]}
    )
    offer = {
        "ACCT_NUM": pa.array([7], pa.int32()),
        "credit_limit": pa.array([D("10.5")], pa.decimal128(6, 1)),
        "offer_amount": pa.array([None], pa.int16()),
        "offer_date": ["03/01/1970"],
    }
    decision = {
        "acct_decision_id": [D(7)],
        "decision_status": ["AP"],
        "decision_date": ["01/02/2024"],
        "loaded_at": [date(2024, 2, 3)],
    }
    add_file(source_dir, "base", "narrow", **offer)
    add_file(source_dir, "decision", "narrow", **decision)
    return source_dir


def test_import_casts_each_source_schema_independently(spark, data_dir, tmp_path):
    totals_df = run_import_warehouse_tables(
        spark, data_dir, tmp_path / "out", DAY_FIRST_FORMAT
    )
    assert_same_rows(
        totals_df.where("table_name = 'base'").drop("table_name"),
        [
            ("acct_num", "bigint", 2, 1, 0, 10**11 + 7),
            ("credit_limit", "decimal(12,2)", 2, 1, 0, D("10000000010.49")),
            ("offer_amount", "decimal(12,2)", 2, 1, 1, D("0.50")),
            ("offer_date", "date", 2, 1, 0, 3),
            ("open_date", "date", 2, 0, 2, 0),
            ("balance", "decimal(12,2)", 2, 0, 2, 0),
        ],
    )
    assert_same_rows(StoredTable(spark, tmp_path / "out/decision").read(), [DECISION])


def test_audit_accepts_files_with_mixed_schemas(spark, data_dir, tmp_path):
    run_campaign_audit(spark, data_dir, tmp_path / "out", DAY_FIRST_FORMAT)
    report_df = StoredTable(spark, tmp_path / "out/monitoring_report").read()
    expected = [(7, D("10.5"), date(2024, 2, 1)), (*LARGE_OFFER[:2], None)]
    assert_same_rows(
        report_df.select("acct_num", "credit_limit", "decision_date"), expected
    )


@pytest.mark.parametrize(
    ("limit", "day", "problem"),
    [(1.5, "01/02/2024", "is double"), (1, "30/02/2024", "30/02/2024")],
)
def test_lossy_cast_in_one_file_prevents_all_table_writes(
    spark, data_dir, tmp_path, limit, day, problem
):
    change = {
        "account_number": [7],
        "credit_limit_after": [limit],
        "change_date": [day],
    }
    add_file(data_dir, "change_record", "lossy", **change)
    with pytest.raises(SchemaError, match=problem):
        run_import_warehouse_tables(spark, data_dir, tmp_path / "out", DAY_FIRST_FORMAT)
    assert not (tmp_path / "out").exists()

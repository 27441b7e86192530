"""Tests that source tables are validated and previewed without altering their values."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from limitwatch.operators.drilldown import run_offer_preview
from limitwatch.operators.monitoring import REPORT_TABLES, monitoring_report
from limitwatch.operators.quality import (
    preview_table,
    preview_tables,
    run_preview_tables,
)
from limitwatch.sources.schemas import AUDITED_TABLES
from limitwatch.sources.tables import (
    SchemaError,
    conform_to_schema,
    read_audited_tables,
    read_table,
    read_tables,
    register_views,
)
from tests.support import assert_matches, assert_same_rows, to_multiset, table


def test_column_names_are_normalized_to_declared_case(spark):
    letter_df = table(spark, "letter", [])
    uppercase_df = letter_df.toDF(
        *(name.upper() for name in letter_df.columns)
    ).withColumn("Desk", F.lit(1))
    assert conform_to_schema(uppercase_df, "letter").columns == [
        *letter_df.columns,
        "Desk",
    ]


def test_schema_error_reports_all_violations(spark):
    base_df = table(spark, "base", []).drop("offer_amount", "segment")
    with pytest.raises(
        SchemaError, match="offer_amount is absent; credit_limit is double"
    ):
        conform_to_schema(base_df.withColumn("credit_limit", F.lit(1.5)), "base")


def test_compatible_numeric_types_and_string_dates_produce_same_report(
    spark, tangled_dir
):
    def cast_column(name: str, dtype: str):
        if dtype == "date":
            return F.date_format(name, "dd/MM/yyyy").alias(name)
        return F.col(name).cast(
            {"bigint": "int", "decimal(12,2)": "decimal(10,2)"}.get(dtype, dtype)
        )

    *tables, changes_df = read_tables(spark, tangled_dir, *REPORT_TABLES)
    tables.append(changes_df.where("credit_limit_after < 1e8"))
    conformed = [
        conform_to_schema(
            df.select(*(cast_column(*column) for column in df.dtypes)),
            name,
            "dd/MM/yyyy",
        )
        for name, df in zip(REPORT_TABLES, tables)
    ]
    assert [df.dtypes for df in conformed] == [df.dtypes for df in tables]
    assert_same_rows(monitoring_report(*conformed), monitoring_report(*tables))


@pytest.mark.parametrize(
    ("column", "fitting", "lossy"),
    [
        ("credit_limit_after", Decimal("1.500"), Decimal("1.505")),
        ("credit_limit_after", 10**9, 10**10),
        ("account_number", Decimal(2**63 - 1), Decimal(2**63)),
        ("change_date", "2024-02-29", "2023-02-29"),
        ("change_date", "2024-02-29", "2024-02-29 or so"),
    ],
)
def test_lossy_cast_fails_fast(spark, column, fitting, lossy):
    changes_df = table(spark, "change_record", [(1, None, None)])
    assert conform_to_schema(
        changes_df.withColumn(column, F.lit(fitting)), "change_record"
    ).first()[column]
    with pytest.raises(SchemaError, match=f"{column} holds '{lossy}'"):
        conform_to_schema(changes_df.withColumn(column, F.lit(lossy)), "change_record")


def test_registered_views_can_be_queried_by_name(spark, tangled_dir):
    register_views(spark, tangled_dir)
    for name in AUDITED_TABLES:
        assert_matches(spark.sql(f"SELECT * FROM {name}"), f"FROM {name}", tangled_dir)


def test_preview_returns_twenty_numbered_rows_per_table(spark, sample_dir):
    preview_df = run_preview_tables(spark, sample_dir)
    assert preview_df.dtypes == [
        ("table_name", "string"),
        ("row_no", "int"),
        ("row_json", "string"),
    ]
    expected = [(name, row_no) for name in AUDITED_TABLES for row_no in range(1, 21)]
    assert_same_rows(preview_df.select("table_name", "row_no"), expected)


def test_preview_rows_round_trip_unchanged(spark, tangled_dir):
    tables = read_audited_tables(spark, tangled_dir)
    preview_df = preview_tables(tables, rows=10_000)
    for name, source_df in tables.items():
        parsed_row = F.from_json("row_json", source_df.schema).alias("row")
        parsed_df = (
            preview_df.where(F.col("table_name") == name)
            .select(parsed_row)
            .select("row.*")
        )
        assert_same_rows(parsed_df, source_df)
        assert_same_rows(preview_table(source_df, rows=10_000), source_df)


def test_preview_row_is_serialized_as_json_object(spark):
    base_df = table(spark, "base", [(1, Decimal("0.50"), None)])
    parsed_row = json.loads(preview_tables({"base": base_df}).first().row_json)
    assert parsed_row == {"acct_num": 1, "credit_limit": 0.5}


def test_offer_preview_is_subset_of_offer_list(spark, tangled_dir):
    preview_rows = to_multiset(run_offer_preview(spark, tangled_dir))
    assert preview_rows.total() == 20
    assert (
        preview_rows - to_multiset(read_table(spark, tangled_dir, "base")) == Counter()
    )


def test_empty_tables_have_empty_previews(spark, empty_dir):
    assert run_preview_tables(spark, empty_dir).isEmpty()

"""Tests that stored tables commit atomically and never delete data they did not write."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from limitwatch.runtime import ScratchSpace, session_settings, create_small_dataframe
from limitwatch.sources import row_sets, store
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.published import PublishedTable
from limitwatch.sources.row_sets import DeduplicatedTable
from limitwatch.sources.store import MergedTable, StoredTable
from tests.support import Stopped, assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "month string, n bigint"
    )


def test_table_does_not_exist_before_first_commit(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("split_by", [None, "month"])
def test_replace_and_append(spark, tmp_path, rows, file_format, split_by):
    def make_df(*values):
        return rows(*values).withColumn("again", F.col("n"))

    table = StoredTable(spark, tmp_path, split_by=split_by, file_format=file_format)
    table.replace(make_df())
    assert table.read().dtypes == make_df().dtypes and table.read().isEmpty()
    table.append(make_df(("gone", 0)))
    table.replace(make_df(("01", 1), (None, 2)))
    table.append(make_df(("01", 1), ("a/b", None)), through="x")
    reopened = StoredTable(spark, tmp_path)
    assert_same_rows(
        reopened.read(), make_df(("01", 1), ("01", 1), (None, 2), ("a/b", None))
    )
    assert reopened.progress == {"through": "x"}


def test_rejects_csv_write_that_would_drop_null_rows(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, split_by="month", file_format="csv")
    with pytest.raises(ValueError, match="two columns"):
        table.replace(rows(("01", None)))


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, rows):
    table = PublishedTable(spark, tmp_path, "table", "month")
    table.replace(rows(("kept", 1), ("a:b", 2), ("emptied", 3)))
    files_before = set(tmp_path.glob("table/month=kept/*"))
    table.replace(rows(("kept", 9), ("a:b", 9)), only=["a:b", "emptied"])
    assert_same_rows(table.read(), [("kept", 1), ("a:b", 9)])
    assert files_before and set(tmp_path.glob("table/month=kept/*")) == files_before


def test_publish_recovers_from_failure_between_partition_moves(spark, tmp_path, rows):
    table = PublishedTable(spark, tmp_path, "table", "month")
    original_move = HadoopPath.move_to
    table.replace(rows(("a", 1), ("b", 1), ("c", 1)))

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if target.path == f"{tmp_path}/table/month=b":
            raise Stopped
        original_move(source, target)

    with mock.patch.object(HadoopPath, "move_to", move_or_fail), pytest.raises(Stopped):
        table.replace(rows(("a", 2), ("b", 2)))
    assert_same_rows(
        PublishedTable(spark, tmp_path, "table", "month").read(), [("a", 2), ("b", 2)]
    )


@pytest.mark.parametrize("split_by", [None, "month"])
def test_deduplicated_table_stores_each_row_once(spark, tmp_path, rows, split_by):
    table = DeduplicatedTable(spark, f"{tmp_path}/set", rows().schema, split_by)
    assert table.read().isEmpty()
    table.add(rows(("01", 1), ("01", 1), ("01", None)))
    table.add(rows(("01", None), ("02", 1)))
    assert_same_rows(table.read(), [("01", 1), ("01", None), ("02", 1)])


@pytest.mark.parametrize(
    ("broadcast_limit", "joins"),
    [("-1", ["LeftAnti"]), ("1m", ["LeftAnti", "LeftSemi"])],
)
def test_deduplication_uses_single_join_when_batch_is_too_large_to_broadcast(
    spark, tmp_path, rows, broadcast_limit, joins
):
    table = DeduplicatedTable(spark, f"{tmp_path}/set", rows().schema, "month")
    table.add(rows(("01", 1), ("01", None)))
    with (
        session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ),
        mock.patch.object(
            row_sets, "add_files", wraps=row_sets.add_files
        ) as add_files_spy,
    ):
        table.add(rows())
        table.add(rows(("01", None), ("01", 2), ("01", 2), ("02", None)))
    plan = (
        add_files_spy.call_args.args[0]._jdf.queryExecution().optimizedPlan().toString()
    )
    assert re.findall(r"Join (\w+)", plan) == joins
    assert_same_rows(table.read(), [("01", 1), ("01", None), ("01", 2), ("02", None)])


def test_sorted_table_deduplicates_against_rows_written_unsorted(spark, tmp_path, rows):
    DeduplicatedTable(spark, f"{tmp_path}/set", rows().schema, "month").add(
        rows(("01", 1), ("01", 9))
    )
    sorted_table = DeduplicatedTable(
        spark, f"{tmp_path}/set", rows().schema, "month", order_by=F.col("n")
    )
    incoming_rows = [("01", 1), ("01", -3), ("01", None), ("02", None)]
    for batch in (incoming_rows, [], incoming_rows):
        sorted_table.add(rows(*batch))
    assert_same_rows(sorted_table.read(), [*incoming_rows, ("01", 9)])


def test_scratch_tables_are_deleted_on_job_failure(spark, rows):
    with pytest.raises(Stopped), ScratchSpace(spark, "job") as scratch:
        file = HadoopPath(spark, scratch.table(rows(("01", 1))).inputFiles()[0])
        assert file.exists()
        raise Stopped
    assert not file.exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    StoredTable(spark, tmp_path).replace(rows(("01", 1)), batch=1)
    failing_df = spark.range(4).select(
        F.lit("02").alias("month"),
        F.when(F.col("id") == 3, F.raise_error("stop")).cast("long"),
    )
    with pytest.raises(PySparkException):
        StoredTable(spark, tmp_path).replace(failing_df.toDF("month", "n"), batch=2)
    table = StoredTable(spark, tmp_path)
    assert_same_rows(table.read(), [("01", 1)])
    assert table.progress == {"batch": 1}


def test_concurrent_writer_cannot_overwrite_existing_commit(spark, tmp_path, rows):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append(rows(("01", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("02", 2)))
    assert_same_rows(StoredTable(spark, tmp_path).read(), [("01", 1)])


def test_append_rejects_schema_mismatch(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.append(rows(("01", 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(rows(("01", 1)).drop("n"))


def test_writer_deletes_only_its_own_superseded_directories(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "KEPT_COMMITS", 1)
    (tmp_path / "notes").mkdir()
    previous_writer = StoredTable(spark, tmp_path)
    previous_writer.replace(rows(("00", 0)))
    table, written_dirs = StoredTable(spark, tmp_path), []
    for n in range(4):
        table.replace(rows(("01", n)))
        written_dirs += table.folders
    assert [Path(path).exists() for path in written_dirs] == [False, False, True, True]
    assert Path(previous_writer.folders[0]).exists() and (tmp_path / "notes").exists()
    assert table.unused_folders() == [*previous_writer.folders, written_dirs[2]]
    assert_same_rows(StoredTable(spark, tmp_path).read(), [("01", 3)])


def test_upserts_are_merged_and_compacted(spark, tmp_path, rows):
    def sum_by_month(df):
        return df.groupBy("month").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, tmp_path, sum_by_month, max_layers=2)
    layer_counts = []
    for n in range(1, 6):
        table.upsert(rows(("all", n), (str(n), 1)))
        layer_counts.append(len(table.folders))
    assert layer_counts == [1, 2, 1, 2, 1]
    assert_same_rows(table.read(), [("all", 15), *((str(n), 1) for n in range(1, 6))])

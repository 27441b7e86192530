"""Test that skewed accounts are distributed across partitions without changing the results."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwatch.operators import skew
from limitwatch.operators.sequences import AccountSequence, Lead, Lag, RunningTotal
from limitwatch.runtime import (
    checkpoint_dataframe,
    session_settings,
    create_small_dataframe,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows

NUM_ROWS = 90_000
SKEW_CONF = LARGE_TABLE_CONF | {
    skew.ROWS_PER_SLICE_SETTING: "2000",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_table(spark, account: int | None) -> DataFrame:
    """Build a table in which every third row is a duplicate with `account` as its key."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=40).select(
        F.when(row_id % 3 == 0, F.lit(account)).otherwise(row_id).alias("acct_num")
    )


def test_detects_any_number_of_skewed_accounts_by_exact_row_count(spark):
    def make_uniform_table(rows_per_account: int) -> DataFrame:
        return spark.range(rows_per_account * 12_000).select(
            (F.col("id") % 12_000).alias("acct_num")
        )

    with session_settings(spark, {skew.ROWS_PER_SLICE_SETTING: "4"}):
        assert (
            skew.find_skewed_accounts(make_uniform_table(2), make_uniform_table(2))
            is None
        )
        assert (
            skew.find_skewed_accounts(
                make_uniform_table(2), make_uniform_table(3)
            ).count()
            == 12_000
            > skew.MAX_BROADCAST_ACCOUNTS
        )
        joined = skew.join_by_account(
            make_uniform_table(2), optional=[make_uniform_table(3)]
        )
        assert_same_rows(joined, make_uniform_table(6))


def test_account_skewed_by_join_fanout_is_distributed_by_default(spark):
    rows = [(7, n) for n in range(300)]
    log_dfs = [
        create_small_dataframe(spark, rows, f"acct_num bigint, {name} int")
        for name in "abc"
    ]
    base_df = spark.range(10, numPartitions=1).toDF("acct_num")
    assert largest_task_share(skew.join_by_account(base_df, optional=log_dfs)) < 0.3


def test_millions_of_duplicates_in_one_file_are_distributed_by_default(spark, tmp_path):
    pq.write_table(
        pa.table({"acct_num": pa.repeat(7, 4_000_000)}), tmp_path / "log.parquet"
    )
    log_df = spark.read.parquet(str(tmp_path))
    base_df = spark.range(10, numPartitions=1).toDF("acct_num")
    assert largest_task_share(skew.join_by_account(base_df, optional=[log_df])) <= 0.51


@pytest.mark.parametrize("role", ["required", "optional"])
def test_skewed_account_in_log_is_distributed(spark, role):
    base_df = spark.range(NUM_ROWS).toDF("acct_num")
    with session_settings(spark, SKEW_CONF):
        joined = skew.join_by_account(base_df, **{role: [make_skewed_table(spark, 7)]})
        assert joined.where("acct_num = 7").count() == NUM_ROWS // 3 + 1
        assert largest_task_share(joined) < 0.12


def test_offers_with_null_join_key_are_distributed_and_preserved(spark):
    log_df = spark.range(NUM_ROWS).toDF("acct_num")
    with session_settings(spark, SKEW_CONF):
        joined = skew.join_by_account(make_skewed_table(spark, None), optional=[log_df])
        assert joined.count() == NUM_ROWS
        assert largest_task_share(joined) < 0.12


def test_salting_is_deterministic_across_task_retries(spark):
    # A retried task may read its rows in a different order.
    base_df = spark.range(10).toDF("acct_num")
    log_df = checkpoint_dataframe(
        spark.range(600, numPartitions=4).select(F.lit(7).alias("acct_num"), "id")
    )

    def get_partition_ids(df: DataFrame) -> DataFrame:
        return skew.join_by_account(base_df, optional=[df]).select(
            "id", F.spark_partition_id()
        )

    with session_settings(spark, SKEW_CONF | {skew.ROWS_PER_SLICE_SETTING: "20"}):
        assert get_partition_ids(log_df).dropna().drop("id").distinct().count() > 10
        reordered_df = checkpoint_dataframe(log_df.sortWithinPartitions(F.rand(1)))
        assert_same_rows(get_partition_ids(reordered_df), get_partition_ids(log_df))


@pytest.mark.parametrize("seed", range(3))
def test_salted_joins_match_plain_joins(spark, seed):
    rng = random.Random(seed)

    def make_random_table(column: str, row_counts: list[int]) -> DataFrame:
        accounts = [
            a for a in [None, *range(60)] for _ in range(rng.choice(row_counts))
        ]
        values = [(account, rng.choice([None, 1, 2, 3])) for account in accounts]
        return create_small_dataframe(spark, values, f"acct_num bigint, {column} int")

    base_df, required_df, first_df, second_df = (
        make_random_table(name, [0, 1, 1, 2, 6]) for name in "abcd"
    )
    summary_df = make_random_table("e", [0, 1])
    filter_df = make_random_table("f", [0, 1, 1]).select("acct_num")

    def apply_left_joins(df: DataFrame) -> DataFrame:
        for right_df in (first_df, second_df, summary_df):
            df = df.join(right_df, "acct_num", "left")
        return df

    join_kwargs = {"optional": [first_df, second_df], "summaries": [summary_df]}
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            skew.join_by_account(base_df, **join_kwargs), apply_left_joins(base_df)
        )
        assert_same_rows(
            skew.join_by_account(
                base_df, required=[required_df], among=filter_df, **join_kwargs
            ),
            apply_left_joins(
                base_df.join(filter_df, "acct_num").join(required_df, "acct_num")
            ),
        )


def test_repeat_rows_produces_exact_counts_without_skew(spark):
    counts = {
        "none": 0,
        "one": 1,
        "chunk": 10_000,
        "chunk and one": 10_001,
        "huge": 1_234_567,
    }
    with session_settings(spark, SKEW_CONF):
        repeated_df = skew.repeat_rows(
            create_small_dataframe(spark, counts.items(), "name string, n bigint"), "n"
        )
        assert repeated_df.columns == ["name"]
        assert (
            dict(repeated_df.groupBy("name").count().collect()) | {"none": 0} == counts
        )
        assert largest_task_share(repeated_df) < 0.12


def test_window_functions_on_skewed_account_are_computed_in_blocks(spark):
    df = spark.range(NUM_ROWS).select(
        F.lit(7).alias("acct_num"), F.col("id").alias("at")
    )
    position = F.col("at")
    with session_settings(spark, SKEW_CONF):
        sequence = AccountSequence(
            ["at"], F.floor(position / 500), skew.find_skewed_accounts(df)
        )
        windowed_df = sequence.add(
            df, sum=RunningTotal(position), before=Lag(position), after=Lead(position)
        )
        expected = [
            (
                7,
                n,
                n * (n + 1) // 2,
                n - 1 if n else None,
                n + 1 if n + 1 < NUM_ROWS else None,
            )
            for n in range(NUM_ROWS)
        ]
        assert_same_rows(windowed_df, expected)
        assert largest_task_share(windowed_df.where("sum >= 0")) < 0.12

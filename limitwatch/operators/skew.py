"""Detect skewed account keys and salt them across tasks, without changing results.

A corporate account, or null keys from a broken feed, can make up a large share of a log.
Reports that return one row per account or day pre-aggregate before the shuffle and do not need
this module. Row-level reports do: adaptive query execution cannot split skewed partitions on the
nullable side of an outer join, in a chain of joins on the same key, or in a window.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.operators.accounts import (
    ACCOUNT,
    select_by_account,
    quoted_col,
    union_tables,
)
from limitwatch.runtime import (
    shuffle_partitions,
    create_small_dataframe,
    materialize_to_parquet,
)

# Session config key. An account is skewed if its joined rows exceed one slice (salt bucket).
ROWS_PER_SLICE_SETTING = "spark.limitwatch.skew.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 1_000_000
# Up to this many skewed accounts are inlined in the plan and broadcast. Larger sets go to Parquet.
MAX_BROADCAST_ACCOUNTS = 10_000
_COPIES_PER_CHUNK = 10_000
_NO_SKEW_KEY = "limitwatch.noneHot"

_log = logging.getLogger(__name__)


class _JoinSide(NamedTuple):
    rows: DataFrame
    join_type: str


@contextmanager
def none_hot(spark: SparkSession) -> Iterator[None]:
    """Skip skew detection for a job that has already checked all its tables and found no skew.

    Applies to the calling thread and any work it runs through `map_concurrently`.
    """
    spark.sparkContext.setLocalProperty(_NO_SKEW_KEY, "true")
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_NO_SKEW_KEY, None)


def find_skewed_accounts(*tables: DataFrame) -> DataFrame | None:
    """Return accounts whose joined row count is too large for one task, or None if there are none.

    Detection uses exact key counts. `_hot_side` is the index of the table with the most rows for
    `_hot_account`, and `_hot_slices` is the number of salt buckets to split the account into.
    """
    spark = tables[0].sparkSession
    side_indices = range(len(tables))
    if spark.sparkContext.getLocalProperty(_NO_SKEW_KEY):
        return None
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(_DEFAULT_ROWS_PER_SLICE))
    )
    keys_df = union_tables(
        *(select_by_account(tables[i], F.lit(i).alias("side")) for i in side_indices)
    )
    row_counts = [
        F.greatest(F.count_if(F.col("side") == i), F.lit(1)) for i in side_indices
    ]
    joined_row_count = math.prod(row_counts, start=F.lit(1.0))
    max_row_count = F.array_max(F.array(*row_counts))
    skewed_accounts = (
        keys_df.groupBy(F.col(ACCOUNT).alias("_hot_account"))
        .agg(
            (F.array_position(F.array(*row_counts), max_row_count) - 1).alias(
                "_hot_side"
            ),
            F.ceil(F.least(joined_row_count / rows_per_slice, max_row_count)).alias(
                "_hot_slices"
            ),
        )
        .where(F.col("_hot_slices") > 1)
    )
    collected = skewed_accounts.orderBy("_hot_account").take(MAX_BROADCAST_ACCOUNTS + 1)
    if not collected:
        return None
    _log.info("splitting hot accounts, such as %s", collected[0][0])
    return (
        create_small_dataframe(spark, collected, skewed_accounts.schema)
        if len(collected) <= MAX_BROADCAST_ACCOUNTS
        else materialize_to_parquet(skewed_accounts)
    )


def mark_skewed_accounts(df: DataFrame, skewed_accounts: DataFrame) -> DataFrame:
    """Add the `_hot_side` and `_hot_slices` columns; both are null for non-skewed accounts.

    If `skewed_accounts` is too large to broadcast, the lookup join is salted to avoid skew there too.
    """
    same_account = F.col(ACCOUNT).eqNullSafe(F.col("_hot_account"))
    if not skewed_accounts.inputFiles():
        return df.join(F.broadcast(skewed_accounts), same_account, "left").drop(
            "_hot_account"
        )
    num_salts = shuffle_partitions(df.sparkSession)
    skewed_accounts = skewed_accounts.withColumn(
        "_hot_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    marked_df = df.join(
        skewed_accounts, same_account & (F.col("_salt") == F.col("_hot_salt")), "left"
    )
    return marked_df.drop("_hot_account", "_hot_salt", "_salt")


def join_by_account(
    left_df: DataFrame,
    *,
    required: Sequence[DataFrame] = (),
    optional: Sequence[DataFrame] = (),
    summaries: Sequence[DataFrame] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Join tables on `acct_num`, shuffling each once. Duplicate keys fan out; nulls never match.

    `required` tables are inner-joined to `left_df` and `optional` tables are left-joined. The last
    two arguments must have at most one row per account: `summaries` are left-joined, and `among`
    lists the accounts to keep, applied as a semi join before the main join.

    Skewed accounts are salted: the table with the most rows for an account distributes them across
    salt buckets, and the other tables replicate their rows to every bucket.
    """
    has_key = F.col(ACCOUNT).isNotNull()
    detail_sides = [
        _JoinSide(left_df, "hub"),
        *(_JoinSide(table.where(has_key), "inner") for table in required),
        *(_JoinSide(table.where(has_key), "left") for table in optional),
    ]
    if among is not None:
        detail_sides = [
            _JoinSide(df.join(among, ACCOUNT, "semi"), how) for df, how in detail_sides
        ]
    sides = [*detail_sides, *(_JoinSide(table, "left") for table in summaries)]
    skewed_accounts = find_skewed_accounts(*(side.rows for side in detail_sides))
    if skewed_accounts is None:
        return _join_all(sides, [ACCOUNT])

    join_keys = [ACCOUNT, "_slice"]
    salted_sides = [
        side._replace(rows=_slice(side.rows, i, skewed_accounts))
        for i, side in enumerate(sides)
    ]
    # Buckets are small before the join. A fixed partition count stops AQE from coalescing them.
    repartitioned_df = salted_sides[0].rows.repartition(
        shuffle_partitions(left_df.sparkSession), *join_keys
    )
    joined_df = _join_all(
        [salted_sides[0]._replace(rows=repartitioned_df), *salted_sides[1:]], join_keys
    )
    # Drop buckets that contain only replicated rows, which would otherwise appear as unmatched.
    marker_cols = [f"_dealt_{i}" for i in range(len(sides))]
    return joined_df.where(F.coalesce(*marker_cols[: len(detail_sides)])).drop(
        "_slice", *marker_cols
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into chunks, which are repartitioned before being exploded.
    """
    count = F.col(count_col).cast("long")
    chunk_offsets = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(count - F.col("_start"), F.lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        df.where(count > 0)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(shuffle_partitions(df.sparkSession), _row_hash(df), "_start")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def _slice(table: DataFrame, side_index: int, skewed_accounts: DataFrame) -> DataFrame:
    """Add the `_slice` salt column and mark rows assigned to one bucket rather than replicated."""
    # Assign salts round-robin so that exact duplicates are distributed too. Sorting first keeps the
    # assignment deterministic when a retried task reads its rows in a different order.
    is_skewed_side = F.col("_hot_side") == side_index
    indexed_df = (
        mark_skewed_accounts(table, skewed_accounts)
        .sortWithinPartitions(
            F.when(is_skewed_side, F.col(ACCOUNT)),
            F.when(is_skewed_side, _row_hash(table)),
        )
        .withColumn(
            "_turn", F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        )
    )
    assigned_salt = F.pmod("_turn", "_hot_slices")
    has_single_salt = F.col("_hot_side").isNull() | (F.col("_hot_side") == side_index)
    salts = F.when(
        has_single_salt, F.array(F.coalesce(assigned_salt, F.lit(0)))
    ).otherwise(F.sequence(F.lit(0), F.col("_hot_slices") - 1))
    return (
        indexed_df.select(
            "*",
            salts.alias("_slice"),
            F.when(has_single_salt, True).alias(f"_dealt_{side_index}"),
        )
        .withColumn("_slice", F.explode("_slice"))
        .drop("_hot_side", "_hot_slices", "_turn")
    )


def _row_hash(table: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants are not hashable, so they are cast to strings."""
    return F.xxhash64(
        *(
            (
                quoted_col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else quoted_col(name)
            )
            for name, dtype in table.dtypes
        )
    )


def _join_all(sides: Sequence[_JoinSide], join_keys: list[str]) -> DataFrame:
    joined_df = sides[0].rows
    for side in sides[1:]:
        joined_df = joined_df.join(side.rows, join_keys, side.join_type)
    return joined_df

"""Add group-level aggregates to every row, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwatch.runtime import shuffle_partitions

# Salts are hash-partitioned, so too few of them would be distributed unevenly.
_MIN_SALTS = 64

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add a column per aggregate, given as `name=(F.min, column)`; `F.max` and `F.sum` also work.

    Each group is salted by the `salt_by` column across all shuffle partitions, so the final merge
    sees only one row per salt for each group. `key` must not be null, and `rows` is read twice.
    """
    n_salts = max(shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(group_window)
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "salt"]).drop("salt")


def id_sort_key(id_col: str = "doc_id") -> Column:
    """Return a sort key that orders by id (nulls last), breaking ties on the unique `row` column."""
    return F.struct(F.isnull(id_col).alias("is_unnamed"), id_col, "row")

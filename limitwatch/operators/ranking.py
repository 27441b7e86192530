"""Global ranks and running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwatch.runtime import ScratchSpace, shuffle_partitions


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    scratch: ScratchSpace,
    **amounts: Column,
) -> DataFrame:
    """Add a running total of each amount, up to and including the current row.

    `order_by` must have no ties, and amounts must be non-null. Rows are range-partitioned, and each
    partition's running total is offset by the totals of the preceding partitions. The partitions
    are materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned_df = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *order_by
    )
    partitioned_df = scratch.table(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    offset_window = Window.orderBy("_range")
    offset_cols = [
        (F.sum(name).over(offset_window) - F.col(name)).alias(name) for name in amounts
    ]
    offsets_df = partition_totals.select(
        "_range", F.struct(*offset_cols).alias("_before")
    )
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(v).over(partition_window)
        for name, v in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(running_totals)
        .drop("_range", "_before")
    )

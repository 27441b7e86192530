"""Estimate distinct callers for any period from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.dates import month_label
from limitwatch.operators.account_days import DAY, select_dated_events
from limitwatch.operators.accounts import ACCOUNT
from limitwatch.runtime import resolve_output_dir
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table

# 2^14 registers: at most 16 KB per day, with a standard error below 1 percent.
_LOG2_REGISTERS = 14


def daily_caller_sketches(call_record: DataFrame) -> DataFrame:
    """Return the exact call count and a HyperLogLog sketch of the accounts for each call date."""
    return (
        select_dated_events(call_record, "call_date")
        .groupBy(F.col(DAY).alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg(ACCOUNT, _LOG2_REGISTERS).alias("callers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up call counts and estimated distinct callers to the 'day', 'month' and 'all' grains."""
    periods = F.create_map(
        *(F.lit("day"), F.col("call_date").cast("string")),
        *(F.lit("month"), month_label("call_date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select(F.explode(periods).alias("grain", "period"), "calls", "callers")
        .groupBy("grain", "period")
        .agg(
            F.sum("calls").alias("calls"),
            F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("responders"),
        )
    )


def run_approx_responders_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily caller sketches and return the daily, monthly and overall estimates."""
    sketches = daily_caller_sketches(read_table(spark, data_dir, "call_record"))
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir, 'sketches')}/caller_sketches"
    )
    table.replace(sketches)
    return roll_up_sketches(table.read())

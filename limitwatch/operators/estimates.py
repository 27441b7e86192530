"""Approximate results with stated error bounds, from bounded-size sketches and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.functions.checks import target_limit
from limitwatch.functions.dates import month_label, truncate_to_month
from limitwatch.operators.accounts import ACCOUNT, select_non_null_accounts
from limitwatch.sources.tables import read_table

PERCENTS = (1, 25, 50, 75, 90, 99)
# This accuracy bounds the quantile sketch's rank error at 0.1 percent of the rows.
_QUANTILE_ACCURACY = 1000
# Partial sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512


def approx_limit_quantiles(
    base: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of the old limit, offer amount and target limit per segment.

    Each result is an actual input value, with a rank error well under half a percentage point.
    """
    quantiles = [percentile / 100 for percentile in percentiles]

    def build_summary(measure: str, amount: Column) -> Column:
        quantile_values = F.percentile_approx(
            amount.cast("decimal(13,2)"), quantiles, _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(amount).alias("value_count"),
            quantile_values.alias("amounts"),
        )

    summaries = F.array(
        build_summary("credit_limit", F.col("credit_limit")),
        build_summary("offer_amount", F.col("offer_amount")),
        build_summary("should_up_to", target_limit()),
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return (
        base.groupBy("segment")
        .agg(summaries.alias("summaries"))
        .select("segment", F.inline("summaries"))
        .select("*", F.explode(amount_by_percentile).alias("percent", "amount"))
        .select("segment", "measure", "percent", "value_count", "amount")
    )


def run_approx_limit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of old limits, offer amounts and target limits per segment."""
    return approx_limit_quantiles(read_table(spark, data_dir, "base"))


def approx_frequent_callers(
    call_record: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all accounts with at least `min_share` of the calls, and none below half that share.

    Frequent-item sketches are built in one pass, avoiding a shuffle of all accounts. They track
    ten times as many accounts as can reach the threshold, which bounds the error in `calls` at
    0.35 times the threshold.
    """
    max_items_tracked = F.lit(math.ceil(10 / min_share))
    k = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        select_non_null_accounts(
            call_record, (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(ACCOUNT), max_items_tracked
            ).alias("summary"),
            F.count("*").alias("calls"),
        )
    )
    # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        ).alias("summary"),
        F.sum("calls").alias("total_calls"),
    )
    top_callers = F.call_function("approx_top_k_estimate", F.col("summary"), k)
    # The sketch never underestimates a count, so no account that meets the threshold is missed.
    return merged_sketch.select(
        F.inline(top_callers).alias(ACCOUNT, "calls"), "total_calls"
    ).where(F.col("calls") >= F.floor(F.col("total_calls") * min_share))


def run_approx_frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts that skew the call counts."""
    return approx_frequent_callers(read_table(spark, data_dir, "call_record"))


def audit_sample(
    decision: DataFrame, samples_per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample distinct accounts, stratified by decision status and month, with sampling weights.

    Accounts are ranked by a seeded hash, so the sample does not depend on row order, duplicates or
    task retries. Spark keeps only each task's top rows before ranking a whole stratum. A stratum's
    weights sum to its size.
    """
    stratum = F.struct(
        "decision_status", truncate_to_month("decision_date").alias("month")
    )
    population = select_non_null_accounts(decision, stratum.alias("stratum")).distinct()
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.xxhash64(F.lit(seed), "stratum", ACCOUNT)
    sample_rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(sample_hash, ACCOUNT)
    )
    sample = population.withColumn("draw_no", sample_rank).where(
        F.col("draw_no") <= samples_per_stratum
    )
    return sample.join(stratum_sizes, "stratum").select(
        "stratum.decision_status",
        month_label("stratum.month").alias("decision_month"),
        "draw_no",
        F.col(ACCOUNT).alias("acct_decision_id"),
        "stratum_size",
        (
            F.col("stratum_size") / F.least("stratum_size", F.lit(samples_per_stratum))
        ).alias("weight"),
    )


def run_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Deterministically sample up to 25 accounts per status and month for manual review."""
    return audit_sample(read_table(spark, data_dir, "decision"), seed=seed)

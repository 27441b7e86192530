"""Resolve reissued account numbers (e.g. after a lost card) through chains of any length.

Each retired number has one successor. Chains can merge, and data entry errors can create cycles.
Both traversals use pointer jumping, so a chain of n hops takes about log2(n) iterations. Each
iteration holds at most one row per account number; the transitive closure is never built.
Every iteration is checkpointed, and only unresolved numbers continue to the next one.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.operators.accounts import (
    ACCOUNT,
    get_account_column,
    distinct_accounts,
    union_tables,
    select_non_null_accounts,
)
from limitwatch.operators.skew import join_by_account
from limitwatch.runtime import checkpoint_dataframe, materialize_to_parquet
from limitwatch.sources.tables import read_tables

_ITERATIONS_PER_MATERIALIZATION = 10


def _checkpoint_iteration(paths: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint an iteration's result, periodically writing it to Parquet instead.

    A checkpoint retains its plan's size estimate. Each self-join squares that estimate until the
    number is large enough to stall query planning. Writing to Parquet resets it.
    """
    return (
        checkpoint_dataframe(paths)
        if iteration % _ITERATIONS_PER_MATERIALIZATION
        else materialize_to_parquet(paths)
    )


def _reissue_edges(account_reissue: DataFrame) -> DataFrame:
    return account_reissue.select(
        F.col("old_account_number").alias("number"),
        F.col("new_account_number").alias("ahead"),
    )


def _build_path_lookup(paths: DataFrame, *columns: str) -> DataFrame:
    """Rekey the paths for a self-join on `ahead`, nesting the given columns in the `there` struct."""
    return paths.select(
        F.col("number").alias("ahead"), F.struct(*columns).alias("there")
    )


def resolve_current_account_numbers(account_reissue: DataFrame) -> DataFrame:
    """Map each retired account number to its current number and the reissue count between them.

    Numbers in or leading into a cycle have `is_loop` set and null for both values.
    """
    edges = _reissue_edges(account_reissue)
    retired = edges.select(F.col("number").alias("ahead"), F.lit(False).alias("ended"))
    paths = checkpoint_dataframe(
        edges.join(retired, "ahead", "left").select(
            "number",
            "ahead",
            F.lit(1).cast("long").alias("hops"),
            F.coalesce("ended", F.lit(True)).alias("ended"),
        )
    )
    finished_paths = paths.where("ended")
    active_paths = paths.where(~F.col("ended"))
    prev_active_count = None
    for iteration in itertools.count(1):
        active_count = active_paths.count()
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if active_count in (0, prev_active_count):
            break
        path_lookup = _build_path_lookup(
            union_tables(finished_paths, active_paths), "ahead", "hops", "ended"
        )
        hops = (F.col("hops") + F.col("there.hops")).alias("hops")
        extended_paths = active_paths.join(path_lookup, "ahead").select(
            "number", "there.ahead", hops, "there.ended"
        )
        paths = _checkpoint_iteration(extended_paths, iteration)
        finished_paths = union_tables(finished_paths, paths.where("ended"))
        active_paths = paths.where(~F.col("ended"))
        prev_active_count = active_count
    return union_tables(finished_paths, active_paths).select(
        F.col("number").alias("old_account_number"),
        F.when(F.col("ended"), F.col("ahead")).alias("current_account_number"),
        F.when(F.col("ended"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("ended")).alias("is_loop"),
    )


def remap_to_current_accounts(table: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rename the account column to `acct_num` and replace retired numbers with current ones.

    `mapping` comes from `resolve_current_account_numbers`. Numbers with `is_loop` set are unchanged.
    """
    renamed_df = table.withColumnRenamed(get_account_column(table), ACCOUNT)
    lookup_df = mapping.select(
        F.col("old_account_number").alias(ACCOUNT), "current_account_number"
    )
    # The lookup is small with unique keys, so use a shuffle hash join to avoid sorting the table.
    return (
        join_by_account(renamed_df, summaries=[lookup_df.hint("shuffle_hash")])
        .withColumn(ACCOUNT, F.coalesce("current_account_number", ACCOUNT))
        .drop("current_account_number")
    )


def _double_stride(active_paths: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping iteration of `offered_forerunners`.

    Each input row holds the number `stride` hops downstream (`ahead`), the minimum number on that
    path (`lowest`), and the count (`offered`) and `nearest` of the offered numbers fewer than
    `stride` hops upstream. The output satisfies the same invariant for twice the stride.
    """
    path_min = F.least("lowest", "there.lowest")
    extended_paths = active_paths.join(
        _build_path_lookup(active_paths, "ahead", "lowest"), "ahead", "left"
    ).select(
        "number",
        "offered",
        "nearest",
        "there.ahead",
        path_min.alias("lowest"),
        F.col("there.lowest").alias("ring"),
        (path_min < F.col("lowest")).alias("fell"),
    )
    propagated_nearest = F.col("nearest").withField(
        "hops", F.col("nearest.hops") + stride
    )
    propagated_offers = active_paths.select(
        F.col("ahead").alias("number"),
        "offered",
        propagated_nearest.alias("nearest"),
        F.lit(True).alias("hit"),
    )
    state_aggs = [
        F.max(name).alias(name) for name in ("ahead", "lowest", "ring", "fell", "hit")
    ]
    return (
        union_tables(extended_paths, propagated_offers)
        .groupBy("number")
        .agg(
            F.try_sum("offered").alias("offered"),
            F.min("nearest").alias("nearest"),
            *state_aggs,
        )
    )


def offered_forerunners(base: DataFrame, account_reissue: DataFrame) -> DataFrame:
    """Count the offered accounts among each `number` and its ancestors, and find the `nearest`."""
    offered_accounts = distinct_accounts(base).withColumn("number", F.col(ACCOUNT))
    self_match = F.struct(F.lit(0).cast("long").alias("hops"), ACCOUNT)
    is_offered = F.col(ACCOUNT).isNotNull()
    initial_state = checkpoint_dataframe(
        _reissue_edges(account_reissue)
        .join(offered_accounts, "number", "left")
        .select(
            "number",
            "ahead",
            F.col("ahead").alias("lowest"),
            is_offered.cast("long").alias("offered"),
            F.when(is_offered, self_match).alias("nearest"),
        )
    )
    active_paths = initial_state
    finished_paths = []
    stride = 1
    prev_target_count = None
    for iteration in itertools.count(1):
        state = _checkpoint_iteration(_double_stride(active_paths, stride), iteration)
        active_paths = state.where(F.col("ahead").isNotNull())
        finished_paths.append(state.where(F.col("ahead").isNull()))
        active_count, target_count, new_min_count = state.agg(
            F.count("ahead"), F.count("hit"), F.count_if("fell")
        ).first()
        # Once the set of path targets stops shrinking, it contains exactly the nodes on cycles. If
        # no path finds a new minimum either, every path has traversed its entire cycle.
        if not active_count or (
            target_count == prev_target_count and not new_min_count
        ):
            break
        stride = 2 * stride
        prev_target_count = target_count

    # Each traversal of a cycle recounts its ancestors, so nodes on a cycle use the cycle's total.
    cycle_totals = (
        active_paths.join(
            initial_state.where(F.col("offered") > 0), "number", "left_semi"
        )
        .groupBy("ring")
        .agg(F.count("*").alias("ring_total"))
    )
    cycle_nodes = active_paths.select(F.col("ahead").alias("number"), "ring").distinct()
    return (
        union_tables(
            *finished_paths, active_paths, cycle_nodes.join(cycle_totals, "ring")
        )
        .groupBy("number")
        .agg(
            F.coalesce(F.max("ring_total"), F.try_sum("offered")).alias("offered"),
            F.min("nearest").alias("nearest"),
        )
    )


def recover_orphan_decisions(
    base: DataFrame, decision: DataFrame, account_reissue: DataFrame
) -> DataFrame:
    """Match each account that has a decision but no offer to the offered account it replaced.

    `acct_num` is the offered ancestor with the fewest `hops`, with ties broken by lowest account
    number. Both columns are null if there is no such ancestor.
    """
    orphans = (
        union_tables(
            select_non_null_accounts(decision, F.lit(False).alias("is_offer")),
            select_non_null_accounts(base, F.lit(True).alias("is_offer")),
        )
        .groupBy(F.col(ACCOUNT).alias("number"))
        .agg(
            F.count("*").alias("decision_rows"),
            F.bool_or("is_offer").alias("has_offer"),
        )
        .where(~F.col("has_offer"))
    )
    return orphans.join(
        offered_forerunners(base, account_reissue), "number", "left"
    ).select(
        F.col("number").alias("acct_decision_id"),
        "decision_rows",
        F.coalesce("offered", F.lit(0)).alias("offered_forerunners"),
        F.col("nearest")[ACCOUNT].alias(ACCOUNT),
        F.col("nearest.hops").cast("int").alias("hops"),
    )


def run_recover_orphan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace decisions with no matching offer back through reissues to the offered account."""
    tables = read_tables(spark, data_dir, "base", "decision", "account_reissue")
    return recover_orphan_decisions(*tables)

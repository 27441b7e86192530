"""A random-projection forest that groups vectors with high cosine similarity into leaves.

Each node splits its vectors along a random direction, and vectors near the split spill into both
children. The top levels are built across the cluster, a few levels per pass. Once a node fits in a
single task, that task builds the remaining subtree and compares the vectors within each leaf.

A node whose spread is within the match distance is never split, regardless of its size, because
any split would separate matching pairs.

Splitting a denser node separates more pairs. Each vector therefore tracks the probability that a
matching vector is still in its node, and is added to more trees until the combined probability
reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.arrays import chain, from_list_array
from limitwatch.runtime import ScratchSpace

_LEVELS_PER_PASS = 5
# Well above float32 rounding error, so that no true match is filtered out.
_ROUNDING_TOLERANCE = 1e-3
_Z_SCORES = np.linspace(-6, 6, 1201)
_NORMAL_CDF = np.array([*map(NormalDist().cdf, _Z_SCORES)])
_LEAF_ASSIGNMENT_SCHEMA = "leaf long, row long, tree int, chance double"


@dataclass(frozen=True)
class ForestOptions:
    """Cosine similarity threshold and tree construction parameters.

    `recall` is the probability that a pair exactly at `min_cosine` shares a leaf; it is higher for
    more similar pairs. `spill` is the overlap margin on each side of a split, in standard deviations.
    """

    min_cosine: float = 0.9
    recall: float = 0.995
    spill: float = 0.1
    leaf_size: int = 256
    vectors_per_task: int = 4096
    vectors_per_slice: int = 1024

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    @property
    def link_distance(self) -> float:
        """Maximum Euclidean distance between two matching unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine)

    def n_trees(self, n_vectors: int) -> int:
        """Estimate the tree count needed for `recall` on uniform data. Deeper trees require more."""
        normal = NormalDist()
        margin = 2 * self.spill / self.link_distance
        depth = math.log(self.leaf_size / max(n_vectors, 1), normal.cdf(self.spill))
        if depth <= 0:
            return 1
        expected_excess = (
            2 * self.link_distance * (normal.pdf(margin) - margin * normal.cdf(-margin))
        )
        same_leaf_prob = (1 - expected_excess * normal.pdf(0)) ** math.ceil(depth)
        return math.ceil(math.log(1 - self.recall, max(1 - same_leaf_prob, 1e-9)))


def _same_side_probability(
    z_scores: np.ndarray, spread: np.ndarray | float, forest: ForestOptions
) -> np.ndarray:
    """For vectors in the lower child, return the probability that a match at `min_cosine` is too.

    A spilled vector's probability is divided between both children so it can be summed over leaves.
    """
    correlation = 1 - (forest.link_distance / spread) ** 2 / 2
    threshold = np.where(z_scores < -forest.spill, forest.spill, 0)
    conditional_z = (threshold - correlation * z_scores) / np.sqrt(1 - correlation**2)
    return np.interp(conditional_z, _Z_SCORES, _NORMAL_CDF)


def l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 unit vectors. Inputs must be finite, non-zero and of equal dimension."""
    vectors = (
        from_list_array(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_batches(
    level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by tree and dimension, yielding rows and projections for the next levels."""
    for batch in batches:
        group_keys = np.column_stack(
            [batch["tree"], batch["embedding"].value_lengths()]
        )
        for tree, dim in np.unique(group_keys, axis=0):
            rows = batch.filter((group_keys == (tree, dim)).all(axis=1))
            rng = np.random.default_rng([tree, level])
            directions = rng.normal(size=(dim, _LEVELS_PER_PASS))
            yield rows, l2_normalize(rows["embedding"]) @ directions


def _compute_node_stats(members: DataFrame, level: int) -> DataFrame:
    """Compute each node's `size`, projection means (`centres`) and standard deviation (`spread`)."""
    axes = [f"axis_{i}" for i in range(_LEVELS_PER_PASS)]
    projections_df = tasks.map_partitions(
        members,
        lambda batches: (
            (rows["node"], *projections.T)
            for rows, projections in _project_batches(level, batches)
        ),
        ", ".join(["node long", *(f"{axis} double" for axis in axes)]),
    )
    return projections_df.groupBy("node").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, axes)).alias("centres"),
        F.sqrt(sum(map(F.var_pop, axes)) / len(axes)).alias("spread"),
    )


def _descend(
    forest: ForestOptions, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Assign vectors in large nodes to descendant nodes, at a depth determined by node size."""
    for rows, projections in _project_batches(level, batches):
        centres = from_list_array(rows["centres"])[0].reshape(len(rows), -1)
        spreads = rows["spread"].to_numpy()
        probs = rows["chance"].to_numpy()
        z_scores = (projections - centres) / spreads[:, None]
        depths = np.log2(rows["size"].to_numpy() / forest.vectors_per_task) + 1
        members = np.arange(len(rows))
        node_ids = rows["node"].to_numpy().view(np.uint64)
        for step in range(_LEVELS_PER_PASS):
            z_score = z_scores[members, step]
            should_split = depths[members] > step
            left = ~should_split | (z_score <= forest.spill)
            right = should_split & (z_score >= -forest.spill)
            node_ids = np.append(
                chain(node_ids[left], np.uint64(0)),
                chain(node_ids[right], np.uint64(1)),
            )
            same_side_probs = _same_side_probability(
                np.stack([z_score, -z_score]), spreads[members], forest
            )
            probs = (probs * np.where(should_split, same_side_probs, 1))[
                np.stack([left, right])
            ]
            members = np.append(members[left], members[right])
        child_rows = rows.select(["row", "embedding", "tree"]).take(members)
        yield *child_rows.columns, probs, node_ids.view(np.int64)


def _iter_leaves(
    vectors: np.ndarray, forest: ForestOptions, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's member indices and, per member, the probability that a match shares it."""
    rng = np.random.default_rng(seed)
    pending = [(np.arange(len(vectors)), np.ones(len(vectors)))]
    while pending:
        members, probs = pending.pop()
        node_vectors = vectors[members]
        spread = math.sqrt(node_vectors.var(axis=0).sum())
        if len(members) > forest.leaf_size and spread > forest.link_distance:
            projections = node_vectors @ rng.normal(size=node_vectors.shape[1])
            z_scores = np.outer(
                [1, -1], (projections - np.median(projections)) / spread
            )
            child_masks = z_scores <= forest.spill
            if child_masks.sum(axis=1).max() <= 0.75 * len(members):
                probs = probs * _same_side_probability(z_scores, spread, forest)
                pending += [
                    (members[mask], child_probs[mask])
                    for mask, child_probs in zip(child_masks, probs)
                ]
                continue
        yield members, probs


def _search_subtree(forest: ForestOptions, members: pa.Table) -> tasks.Columns:
    """Build a subtree and return the vectors that have a candidate match in each leaf.

    Each vector is also emitted once with a null leaf and its probability over the whole subtree.
    """
    members = members.sort_by("row")
    vectors = l2_normalize(members["embedding"]).astype(np.float32)
    node_id = members["node"].to_numpy()[:1].view(np.uint64)
    candidates = []
    probs = np.zeros(len(members))
    for leaf, leaf_probs in _iter_leaves(vectors, forest, int(node_id[0])):
        is_similar = (
            vectors[leaf] @ vectors[leaf].T >= forest.min_cosine - _ROUNDING_TOLERANCE
        )
        candidates.append(leaf[is_similar.sum(axis=1) > 1])
        probs[leaf] += leaf_probs
    leaf_ids = chain(node_id, np.arange(len(candidates), dtype=np.uint64) + 2).view(
        np.int64
    )
    leaf_ids = np.repeat(leaf_ids, [*map(len, candidates)])
    output_idx = np.concatenate([*candidates, np.arange(len(members))])
    return (
        pa.concat_arrays([pa.array(leaf_ids), pa.nulls(len(members), pa.int64())]),
        *members.select(["row", "tree"]).take(output_idx).columns,
        np.append(np.zeros(len(leaf_ids)), probs * members["chance"].to_numpy()),
    )


def _build_trees(
    vectors_df: DataFrame, tree_ids: range, forest: ForestOptions, scratch: ScratchSpace
) -> DataFrame:
    """Return leaf assignments for these trees, with `chance` values to sum by `row` and `tree`."""
    tree_col = F.explode(F.sequence(F.lit(tree_ids[0]), F.lit(tree_ids[-1])))
    members = vectors_df.select(
        "row", "embedding", tree_col.alias("tree"), F.lit(1.0).alias("chance")
    )
    members = members.withColumn("node", F.xxhash64("tree", F.size("embedding")))
    fits_in_task = F.col("size") <= forest.vectors_per_task
    is_dense = F.col("spread") <= forest.link_distance
    level = 0
    assignment_dfs = []
    intermediate_dfs = []
    while True:
        node_stats_df = scratch.table(_compute_node_stats(members, level))
        subtrees_df = members.join(node_stats_df.where(fits_in_task), "node", "semi")
        assignment_dfs.append(
            tasks.map_groups(
                subtrees_df,
                "node",
                partial(_search_subtree, forest),
                _LEAF_ASSIGNMENT_SCHEMA,
            )
        )
        dense_df = members.join(node_stats_df.where(~fits_in_task & is_dense), "node")
        assignment_dfs.append(dense_df.select("node", "row", "tree", "chance"))
        large_nodes_df = node_stats_df.where(~fits_in_task & ~is_dense)
        if large_nodes_df.isEmpty():
            assignments_df = scratch.table(reduce(DataFrame.union, assignment_dfs))
            scratch.release(*intermediate_dfs)
            return assignments_df
        descend = partial(_descend, forest, level)
        members = scratch.table(
            tasks.map_partitions(
                members.join(large_nodes_df, "node"), descend, members.schema
            )
        )
        intermediate_dfs.append(members)
        level += _LEVELS_PER_PASS


def _filter_below_recall(
    vectors_df: DataFrame, assignments_df: DataFrame, forest: ForestOptions
) -> DataFrame:
    """Return the vectors that need more trees to reach the target recall.

    `missed` is the log probability that all trees built so far miss a match.
    """
    log_miss_prob = F.log(F.greatest(1 - F.sum("chance"), F.lit(1e-300)))
    by_tree_df = assignments_df.groupBy("row", "tree").agg(
        log_miss_prob.alias("by_tree")
    )
    by_row_df = by_tree_df.groupBy("row").agg(F.sum("by_tree").alias("by_trees"))
    updated_df = vectors_df.join(by_row_df, "row").withColumn(
        "missed", F.col("missed") + F.col("by_trees")
    )
    # The search for a pair stops when either vector is dropped, so each gets half the error budget.
    return updated_df.where(F.col("missed") > math.log((1 - forest.recall) / 2)).drop(
        "by_trees"
    )


def find_candidate_leaves(
    vectors_df: DataFrame, forest: ForestOptions, scratch: ScratchSpace
) -> DataFrame:
    """Return (`leaf`, `row`) pairs for the vectors that may have a match in that leaf.

    `vectors_df` must have a unique `row` and an `embedding`. Separate trees are built for each
    embedding dimension.
    """
    vectors_df = vectors_df.select("row", "embedding", F.lit(0.0).alias("missed"))
    tree_ids = range(1, forest.n_trees(vectors_df.count()) + 1)
    candidate_dfs = []
    while True:
        assignments_df = _build_trees(vectors_df, tree_ids, forest, scratch)
        candidate_dfs.append(
            assignments_df.where("leaf IS NOT NULL").select("leaf", "row")
        )
        previous_df = vectors_df
        vectors_df = scratch.table(
            _filter_below_recall(vectors_df, assignments_df, forest)
        )
        if len(candidate_dfs) > 1:
            scratch.release(previous_df)
        if not (n_vectors := vectors_df.count()):
            return reduce(DataFrame.union, candidate_dfs)
        if n_vectors <= forest.vectors_per_task:
            forest = replace(forest, leaf_size=forest.vectors_per_task)
        tree_ids = range(tree_ids.stop, tree_ids.stop + forest.n_trees(n_vectors))

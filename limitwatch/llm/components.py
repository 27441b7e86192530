"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.runtime import ScratchSpace

EDGES_PER_TASK = 500_000
_BATCHES_PER_CONTRACTION = 50


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest ID in its component, given edges over 0-based node IDs."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    """Contract each chunk of a partition's edges into a star forest."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.append(edges["node"], edges["parent"]), return_inverse=True
        )
        parents = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        yield nodes[nodes != parents], parents[nodes != parents]


def _contract_edges(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.table(
        tasks.map_partitions(edges_df, _contract_partition, "node long, parent long")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    is_inner = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .count()
        == 0
    )


def connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node ID. Roots are omitted.

    `edges_df` has two columns of node IDs. Each iteration hooks every node to its smallest neighbor
    and redirects all edges to those neighbors, halving the tree depth. Each task also contracts its
    edges locally, so fewer, larger partitions need fewer iterations. Every iteration is
    checkpointed, so losing an executor recomputes only part of one iteration. Spark splits the
    skewed join partitions caused by large stars.
    """
    edges_df = scratch.table(edges_df.toDF("node", "parent"))
    n_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    edges_df = _contract_edges(edges_df.coalesce(n_partitions), scratch)
    while not _is_star_forest(edges_df):
        hooks_df = scratch.table(
            edges_df.groupBy("node").agg(F.min("parent").alias("hook"))
        )
        joined_df = edges_df.join(hooks_df, "node").join(
            hooks_df.toDF("parent", "above"), "parent", "left"
        )
        new_node = F.when(F.col("parent") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        redirected_df = joined_df.select(
            new_node.alias("node"), F.coalesce("above", "parent").alias("parent")
        )
        previous_df = edges_df
        edges_df = _contract_edges(redirected_df.repartition(n_partitions), scratch)
        scratch.release(previous_df, hooks_df)
    return edges_df.toDF("node", "component")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a `component` column, defaulting to the `row` ID for rows with no edges."""
    labeled_df = df.join(components_df.toDF("row", "component"), "row", "left")
    return labeled_df.withColumn("component", F.coalesce("component", "row"))

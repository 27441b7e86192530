"""Find near-duplicate embeddings by cosine similarity and group them into connected components.

Identical vectors are deduplicated first. A random-projection forest assigns the distinct vectors to
candidate leaves, and each leaf is verified in double precision, in tiles of bounded size. A pair
that shares several leaves is counted only in the first, so tiles can return link counts and a
spanning forest instead of pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from limitwatch.llm import tasks
from limitwatch.llm.arrays import from_list_array, offsets_to_segment_ids, segment_sums
from limitwatch.llm.blocks import workspace
from limitwatch.llm.components import (
    connected_components,
    label_components,
    with_component,
)
from limitwatch.llm.groups import id_sort_key, with_group_aggregates
from limitwatch.llm.projection_forest import (
    ForestOptions,
    find_candidate_leaves,
    l2_normalize,
)
from limitwatch.llm.tables import read_corpus_table
from limitwatch.runtime import materialize_to_parquet


def _with_digest(batch: pa.RecordBatch) -> tasks.Columns:
    """Append a digest column: a hash for finite, non-zero vectors and null otherwise."""
    values, offsets = from_list_array(batch["embedding"])
    is_valid = (segment_sums(~np.isfinite(values), offsets) == 0) & (
        segment_sums(values != 0, offsets) > 0
    )
    digests = [*map(xxhash.xxh3_128_digest, np.split(values, offsets[1:-1]))]
    return *batch.columns, pa.array(digests, pa.binary(), mask=~is_valid)


def _shares_earlier_leaf(leaves: pa.ChunkedArray, current_leaf: int) -> np.ndarray:
    """Return a pairwise mask of vectors that share a leaf with an id below `current_leaf`."""
    leaf_ids, offsets = from_list_array(leaves)
    earlier_leaves, columns = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(leaves), len(earlier_leaves)), np.float32)
    membership[offsets_to_segment_ids(offsets)[leaf_ids < current_leaf], columns] = 1
    return membership @ membership.T > 0


def _verify_tile(min_cosine: float, tile: pa.Table) -> tasks.Columns:
    """Return each vector's row id, count of links first found in this tile, and local component root."""
    vectors = l2_normalize(tile["embedding"])
    slices = tile["slice"].to_numpy()
    is_link = (vectors @ vectors.T >= min_cosine) & (
        slices == tile["other"].to_numpy()[:, None]
    )
    is_link = np.triu(
        is_link & ~_shares_earlier_leaf(tile["leaves"], tile["leaf"][0].as_py()), 1
    )
    roots = label_components(len(tile), *np.nonzero(is_link))
    return (
        tile["row"],
        (is_link | is_link.T) @ tile["copies"].to_numpy(),
        tile["row"].take(roots),
    )


def _verify_candidates(
    leaves: DataFrame, vectors: DataFrame, options: ForestOptions
) -> DataFrame:
    """Split each leaf into slices and verify each pair of slices, including self-pairs, as a tile."""
    leaves_by_row = leaves.groupBy("row").agg(F.collect_list("leaf").alias("leaves"))
    n_slices = F.ceil(F.col("size") / options.vectors_per_slice)
    tile_key = F.concat_ws(
        " ", "leaf", F.least("slice", "other"), F.greatest("slice", "other")
    )
    tiles = (
        with_group_aggregates(leaves, "leaf", "row", size=(F.sum, F.lit(1)))
        .join(vectors.join(leaves_by_row, "row"), "row")
        .withColumn("slice", F.pmod(F.xxhash64("row", "leaf"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumn("tile", tile_key)
    )
    verify = partial(_verify_tile, options.min_cosine)
    verified = tasks.map_groups(
        tiles, "tile", verify, "row long, links long, root long"
    )
    return verified.where("links > 0")


def find_near_duplicate_vectors(
    embeddings: DataFrame, options: ForestOptions = ForestOptions()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Pairs below `min_cosine` are never linked. Each component keeps exactly one row, the one with
    the smallest `vec_id` (nulls last), and uses that id as its `component_id`. Duplicate rows are
    linked to each other. Vectors that are null, empty or zero, or contain a null or non-finite
    element, are never linked, nor are vectors of different dimensions. Other columns are ignored,
    and empty input gives an empty result.
    """
    input_df = tasks.repartition_small_input(embeddings).select("vec_id", "embedding")
    schema = StructType([*input_df.schema, StructField("digest", BinaryType())])
    hashed = tasks.map_batches(input_df, _with_digest, schema)
    with workspace(embeddings.sparkSession, "vectors") as scratch:
        rows = scratch.table(hashed.withColumn("row", F.monotonically_increasing_id()))
        valid_rows = rows.where("digest IS NOT NULL").select("row", "digest")
        aggregates = {"original": (F.min, "row"), "copies": (F.sum, F.lit(1))}
        exact_groups = scratch.table(
            with_group_aggregates(valid_rows, "digest", "row", **aggregates).drop(
                "digest"
            )
        )
        deduplicated = exact_groups.where("row = original").join(rows, "row")
        vectors = scratch.table(deduplicated.select("row", "embedding", "copies"))

        leaves = find_candidate_leaves(vectors, options, scratch)
        verified = scratch.table(_verify_candidates(leaves, vectors, options))
        edges = exact_groups.select("row", "original").union(
            verified.select("row", "root")
        )
        components = connected_components(edges.where("row != original"), scratch)
        link_counts = verified.groupBy(F.col("row").alias("original")).agg(
            F.sum("links").alias("links")
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        links_per_row = exact_groups.join(
            scratch.table(link_counts), "original", "left"
        ).withColumn("links", n_links)

        members = with_component(rows.select("row", "vec_id"), components)
        min_id_agg = F.min, id_sort_key("vec_id")
        members = with_group_aggregates(members, "component", "row", keeper=min_id_agg)
        return materialize_to_parquet(
            members.join(links_per_row, "row", "left").select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                F.col("keeper.vec_id").alias("component_id"),
                (F.col("keeper.row") == F.col("row")).alias("kept"),
            )
        )


def run_embedding_dedup(
    spark: SparkSession, data_dir: str, min_cosine: float = ForestOptions.min_cosine
) -> DataFrame:
    """Group near-duplicate embeddings into components and flag the row to keep in each."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, ForestOptions(min_cosine))

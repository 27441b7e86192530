"""Find near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Compute document frequencies over the whole corpus and use them to weight the shingles.
2. Prune documents whose fraction of weight in shared shingles is below the similarity threshold,
   since they cannot match any other document. Sketch the rest with improved consistent weighted
   sampling (Ioffe, 2010), and band the signatures into LSH buckets.
3. Verify each candidate against one leader from its buckets by exact weighted Jaccard similarity.
   This resolves large duplicate groups in linear time.
4. Where a bucket still spans several components, compare all their members in bounded-size tiles,
   so the components are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.llm import shingles, tasks
from limitwatch.llm.arrays import (
    chain,
    distinct_hashes,
    from_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)
from limitwatch.llm.blocks import Block, BlockStore, get_block_id, workspace
from limitwatch.llm.bloom import DuplicateBloomFilter
from limitwatch.llm.components import connected_components, with_component
from limitwatch.llm.exact_dedup import MAX_FILTER_BYTES
from limitwatch.llm.groups import id_sort_key, with_group_aggregates
from limitwatch.llm.tables import (
    select_id_and_text,
    read_corpus_table,
    with_safe_column_names,
)
from limitwatch.runtime import ScratchSpace, materialize_to_parquet

_SHINGLES_PER_DRAW = 256
# Fixed per-document overhead in a tile, measured in shingles.
_DOCUMENT_COST = 200
_SKETCH_SCHEMA = (
    "row long, digest binary, cost long, buckets array<long>, "
    "total double, shingles binary, weights binary"
)


@dataclass(frozen=True)
class NearDedupOptions:
    """Similarity and search settings for near-duplicate detection.

    With the default banding, LSH misses about 1 in 2,800 pairs at the similarity threshold.

    With standard IDF, the more duplicates a text has the lower their similarity, so the largest
    groups would go undetected. `idf_floor` therefore sets the weight of a shingle that occurs in
    every document, relative to 1 for a unique shingle; 0 gives standard IDF weights.
    """

    min_similarity: float = shingles.MIN_SIMILARITY
    shingle_words: int = shingles.SHINGLE_WORDS
    idf_floor: float = 0.5
    bands: int = 20
    samples_per_band: int = 5
    shingles_per_slice: int = 500_000

    def idf(self, frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        normalized_idf = 1 - np.log(frequencies, dtype=np.float64) / np.log(
            n_documents + 1
        )
        return self.idf_floor + (1 - self.idf_floor) * normalized_idf


def compute_weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the MinHash signature of a weighted set by consistent weighted sampling.

    Two sets agree on a sample with probability equal to their weighted Jaccard similarity. Random
    draws are seeded by the element hash and sample index, so they are the same in every document.
    """
    seeds = mix64(np.arange(n_samples, dtype=np.uint64))
    columns = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(hashes), _SHINGLES_PER_DRAW):
        chunk = slice(start, start + _SHINGLES_PER_DRAW)
        bits = mix64(hashes[chunk, None] ^ seeds)
        logs = np.log((bits.view(np.uint16) + np.float32(0.5)) / np.float32(1 << 16))
        r = -(logs[:, 0::4] + logs[:, 1::4])
        c = -(logs[:, 2::4] + logs[:, 3::4])
        beta = (bits * np.uint64(0x9E3779B97F4A7C15)).view(np.uint16)[
            :, 3::4
        ] / np.float32(1 << 16)
        t = np.floor(log_weights[chunk, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        samples = chain(
            hashes[chunk][min_idx], t[min_idx, columns].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[min_idx, columns] < min_log_a, samples, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_idx, columns])
    return signature


def _sketch_block(
    options: NearDedupOptions, n_documents: int, block: Block, messages: pa.Table
) -> tasks.Columns:
    """Sketch documents that could have a near-duplicate. Unique shingles count only in `total`."""
    block_shingles = shingles.compute_block_shingles(block, options.shingle_words)
    frequencies = shingles.read_frequencies(block_shingles, messages)
    idf = options.idf(frequencies, n_documents)
    total_weights = np.add.reduceat(idf, block_shingles.offsets[:-1])
    shared_weights = np.add.reduceat(
        idf * (frequencies > 1), block_shingles.offsets[:-1]
    )
    row_numbers, sketches = block.row_numbers(), []
    for doc_idx in np.flatnonzero(
        shared_weights >= options.min_similarity * total_weights
    ):
        start, stop = block_shingles.offsets[doc_idx : doc_idx + 2]
        doc_shingles = block_shingles.values[start:stop]
        hashes, first_idx, counts = np.unique(
            doc_shingles, return_index=True, return_counts=True
        )
        weights = counts * idf[start + first_idx]
        is_shared = frequencies[start + first_idx] > 1
        signature = compute_weighted_minhash(
            hashes, weights, options.bands * options.samples_per_band
        )
        bands = np.arange(options.bands, dtype=np.uint64)
        buckets = reduce(chain, signature.reshape(-1, options.bands), bands).view(
            np.int64
        )
        digest = xxhash.xxh3_128_digest(hashes.tobytes() + counts.tobytes())
        terms = weights.sum(), hashes[is_shared].tobytes(), weights[is_shared].tobytes()
        sketches.append(
            (
                row_numbers[doc_idx],
                digest,
                is_shared.sum() + _DOCUMENT_COST,
                buckets,
                *terms,
            )
        )
    return [*map(list, zip(*sketches))]


def _verify_tile(min_similarity: float, tile: pa.Table) -> tasks.Columns:
    """Return edges connecting components that have a near-duplicate pair in the same bucket."""
    data, offsets = to_bytes(tile["shingles"])
    vocabulary, term_ids = distinct_hashes(data.view(np.uint64))
    starts = offsets[:-1] // 8
    sizes = np.diff(offsets) // 8
    weights = to_bytes(tile["weights"])[0].view(np.float64)
    totals = tile["total"].to_numpy()
    buckets = from_list_array(tile["buckets"])[0].reshape(len(tile), -1)
    components = tile["component"].to_numpy().copy()
    doc_weights = np.zeros(len(vocabulary))
    for doc_idx in range(len(tile) - 1):
        candidates = doc_idx + np.flatnonzero(
            components[doc_idx:] != components[doc_idx]
        )
        candidates = candidates[(buckets[candidates] == buckets[doc_idx]).any(axis=1)]
        if not len(candidates):
            continue
        doc_slice = slice(starts[doc_idx], starts[doc_idx] + sizes[doc_idx])
        candidate_ranges = concat_ranges(starts[candidates], sizes[candidates])
        doc_weights[term_ids[doc_slice]] = weights[doc_slice]
        min_weights = np.minimum(
            doc_weights[term_ids[candidate_ranges]], weights[candidate_ranges]
        )
        doc_weights[term_ids[doc_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1]
        )
        is_match = overlap >= min_similarity * (
            totals[doc_idx] + totals[candidates] - overlap
        )
        components[np.isin(components, components[candidates[is_match]])] = components[
            doc_idx
        ]
    return tile["component"], components


def _verify_candidates(
    candidates: DataFrame,
    sketches: DataFrame,
    options: NearDedupOptions,
    *,
    leaders_only: bool,
) -> DataFrame:
    """Compare candidates that share a `leader` component and return edges for the matches.

    The leader's own documents (inner) and the remaining candidates (outer) are each split into
    slices, and a tile is a pair of slices. Outer slices are paired with every inner slice and,
    unless `leaders_only` is set, with each other.
    """
    is_leader = F.col("component") == F.col("leader")
    slice_fraction = F.col("cost") / options.shingles_per_slice
    with_sizes = with_group_aggregates(
        candidates,
        "leader",
        "row",
        outside=(F.sum, F.when(~is_leader, slice_fraction)),
        inside=(F.sum, F.when(is_leader, slice_fraction)),
    )
    n_outer = F.ceil("outside")
    n_inner = F.ceil("inside")
    row_hash = F.xxhash64("row", "leader")
    slice_id = F.when(is_leader, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    targets_for_outer = F.sequence(
        n_outer if leaders_only else F.lit(0), n_outer + n_inner - 1
    )
    target_slices = F.when(is_leader, F.sequence(F.lit(0), n_outer - 1)).otherwise(
        targets_for_outer
    )
    tile_id = F.xxhash64(
        "leader", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )
    tiles = (
        with_sizes.withColumn(
            "other", F.explode(F.array_remove(target_slices, slice_id))
        )
        .select(tile_id.alias("tile"), "row", "component")
        .join(sketches.drop("digest", "cost"), "row")
    )
    verify_tile = partial(_verify_tile, options.min_similarity)
    return tasks.map_groups(tiles, "tile", verify_tile, "one long, other long").where(
        "one != other"
    )


def _find_mixed_buckets(documents: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the smallest component id as `leader`."""
    members = documents.select(
        "row", "component", "cost", F.explode("buckets").alias("bucket")
    )
    bounds = {"leader": (F.min, "component"), "last": (F.max, "component")}
    mixed = with_group_aggregates(members, "bucket", "row", **bounds).where(
        "leader < last"
    )
    return mixed.select("leader", "row", "component", "cost")


def _find_components(
    sketches: DataFrame, options: NearDedupOptions, scratch: ScratchSpace
) -> DataFrame:
    metadata = sketches.select("row", "digest", "cost", "buckets")
    metadata = scratch.table(
        with_group_aggregates(metadata, "digest", "row", component=(F.min, "row"))
    )
    exact_duplicates = metadata.where("row != component").select("row", "component")
    distinct_docs = metadata.where("row = component")

    non_leaders = (
        _find_mixed_buckets(distinct_docs).where("row != leader").groupBy("row", "cost")
    )
    non_leaders = scratch.table(non_leaders.agg(F.min("leader").alias("leader")))
    leaders = non_leaders.select(
        F.col("leader").alias("row"), F.lit(1).alias("cost"), "leader"
    )
    candidates = non_leaders.union(leaders.distinct()).withColumn(
        "component", F.col("row")
    )
    edges = _verify_candidates(candidates, sketches, options, leaders_only=True)
    components = connected_components(exact_duplicates.union(edges), scratch)

    relabeled = with_component(distinct_docs.drop("component"), components)
    candidates = scratch.table(_find_mixed_buckets(relabeled).distinct())
    if candidates.isEmpty():
        return components
    edges = _verify_candidates(candidates, sketches, options, leaders_only=False)
    return connected_components(components.union(edges), scratch)


def _assign_duplicate_classes(
    blocks: BlockStore, options: NearDedupOptions, scratch: ScratchSpace
) -> DataFrame:
    """Return every `row` with its `doc_id`, `class_id`, `class_size` and `kept` flag."""
    frequencies = scratch.table(
        shingles.compute_document_frequencies(blocks, options.shingle_words)
    )
    sketch_block = partial(_sketch_block, options, blocks.n_rows)
    sketches = scratch.table(blocks.map_with(frequencies, sketch_block, _SKETCH_SCHEMA))
    rows = with_component(
        blocks.doc_ids(), _find_components(sketches, options, scratch)
    )
    scratch.release(frequencies, sketches)
    aggregates = {"keeper": (F.min, id_sort_key()), "class_size": (F.sum, F.lit(1))}
    return with_group_aggregates(rows, "component", "row", **aggregates).select(
        "row",
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
    )


def near_duplicates(
    documents: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each input row.

    A class is a connected component of the near-duplicate graph. Exactly one row per class is kept
    and provides the class id: the one with the smallest `doc_id`, nulls last. Identical rows are
    treated like any other duplicates. Matching ignores case and spacing. A text shorter than one
    shingle matches only texts with the same words, and null and empty texts match each other. Other
    columns are ignored, and empty input yields empty output.
    """
    with workspace(documents.sparkSession, "near_duplicates") as scratch:
        blocks = BlockStore.store(
            select_id_and_text(tasks.repartition_small_input(documents)), scratch
        )
        return materialize_to_parquet(
            _assign_duplicate_classes(blocks, options, scratch).drop("row")
        )


def _text_digests(block: Block) -> tasks.Columns:
    data, offsets = to_bytes(block.rows["text"])
    digests = [
        hashlib.sha256(data[start:stop]).digest() for start, stop in pairwise(offsets)
    ]
    return block.row_numbers(), digests


def _compute_keep_flags(documents: DataFrame, options: NearDedupOptions) -> DataFrame:
    """For each `id` and text `digest` in a multi-row class, flag whether any such row is `kept`."""
    with workspace(documents.sparkSession, "near_duplicates") as scratch:
        blocks = BlockStore.store(
            select_id_and_text(tasks.repartition_small_input(documents)), scratch
        )
        members = _assign_duplicate_classes(blocks, options, scratch).where(
            "class_size > 1"
        )
        return materialize_to_parquet(
            members.join(blocks.map(_text_digests, "row long, digest binary"), "row")
            .groupBy("digest", F.col("doc_id").alias("id"))
            .agg(F.bool_or("kept").alias("kept"))
        )


def drop_near_duplicates(
    documents: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, unchanged and with all their columns.

    The result rescans `documents`, so no copy of the texts is left on disk. Only rows that a Bloom
    filter marks as possible near-duplicates are shuffled for the join with the keep flags.
    """
    keep_flags = _compute_keep_flags(documents, options)
    # The filter tracks digests seen more than once, so insert each digest twice.
    bloom_filter = DuplicateBloomFilter(
        keep_flags.union(keep_flags), keep_flags.count(), MAX_FILTER_BYTES
    )
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = with_safe_column_names(documents).withColumn("digest", digest)
    # Rows with the same id and text belong to the same class, so keep at most the first.
    dedup_window = Window.partitionBy("digest", "doc_id").orderBy("row")
    candidates = (
        rows.where(bloom_filter.may_repeat())
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
        .drop("row", "place")
    )
    dropped_keys = keep_flags.where("NOT kept").select(
        F.col("digest").alias("copy"), "id"
    )
    deduplicated = candidates.join(
        dropped_keys, F.expr("digest = copy AND CAST(doc_id AS long) <=> id"), "anti"
    )
    return (
        rows.where(~bloom_filter.may_repeat())
        .union(deduplicated)
        .drop("digest")
        .toDF(*documents.columns)
    )


def run_near_dedup(
    spark: SparkSession, data_dir: str, min_similarity: float = shingles.MIN_SIMILARITY
) -> DataFrame:
    """Group documents into near-duplicate classes and flag the one to keep in each class."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(documents, NearDedupOptions(min_similarity))

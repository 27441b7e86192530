"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Use corpus-wide document frequencies to find candidate regions. A span can only contain a
   duplicate if enough of its shingles also occur in another document.
2. Use compact windows to group the regions' passages into intervals that share a MinHash band.
3. Join each interval to the earliest one with the same signature and verify its passages shingle
   by shingle. This takes linear time however many documents share a passage.
4. The earliest region with a signature may contain only part of a passage, so join regions with
   words remaining to all earlier regions sharing a signature, and verify any that could remove more.
5. A signature can misalign self-repeating text, so also search the remainder by the hash of every
   run of words. This guarantees that no exact duplicate is missed.

Regions are compared with their sources in bounded tiles. Text pairs are never shuffled or stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limitwatch.llm import shingles, tasks
from limitwatch.llm.arrays import (
    to_binary_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_bounds,
    concat_ranges,
    segment_sums,
    to_bytes,
    to_list_array,
)
from limitwatch.llm.blocks import Block, BlockStore, get_block_id, workspace
from limitwatch.llm.groups import id_sort_key, with_group_aggregates
from limitwatch.llm.passage_tiles import (
    REPEAT_SCHEMA,
    SHINGLES_PER_STEP,
    further_repeats,
    repeats_of_leads,
    get_region_shingles,
)
from limitwatch.llm.passages import (
    PassageDedupOptions,
    iter_band_intervals,
    find_candidate_spans,
)
from limitwatch.llm.tables import read_corpus_table, with_safe_column_names
from limitwatch.llm.words import find_word_spans
from limitwatch.runtime import ScratchSpace, materialize_to_parquet

_SLICE_SHINGLES = 1 << 19
_FAMILY_SHINGLES = 1 << 16
_MIN_WAVE_BYTES = 256 << 20
_TASK_BYTES = 8 << 20
_REGION_SCHEMA = "row long, doc_id long, start int, last_start int, shingles binary"
_INTERVAL_SCHEMA = "signature long, region long, row long, doc_id long, anchor int"
_REMOVAL_SCHEMA = (
    "n_words long, removed_words long, "
    "spans array<struct<first_word: long, n_words: long, source_id: long>>"
)


def _find_candidate_regions(
    options: PassageDedupOptions, block: Block, messages: pa.Table
) -> tasks.Columns:
    """Find the regions of a block's texts that consist of candidate duplicate passages."""
    hashes = shingles.compute_block_shingles(block, options.shingle_words)
    width = options.width
    shared = np.flatnonzero(shingles.read_frequencies(hashes, messages) > 1)
    starts, stops = find_candidate_spans(
        shared, offsets_to_segment_ids(hashes.offsets)[shared], options
    )
    doc_indices = np.searchsorted(hashes.offsets, starts, "right") - 1
    tokens = hashes.values[concat_ranges(starts, stops - starts)].astype(np.uint32)
    return (
        block.row_numbers()[doc_indices],
        block.rows["doc_id"].take(doc_indices),
        starts - hashes.offsets[doc_indices],
        stops - width - hashes.offsets[doc_indices],
        to_binary_array(tokens, lengths_to_offsets(stops - starts)),
    )


def _rebatch_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in iter_batch_bounds(
            get_region_shingles(batch)[1], SHINGLES_PER_STEP, len(batch)
        ):
            yield batch.slice(start, stop - start)


def _compute_intervals(
    options: PassageDedupOptions, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for regions in _rebatch_regions(batches):
        tokens, offsets = get_region_shingles(regions)
        for intervals in iter_band_intervals(tokens, offsets, options):
            region_indices = np.searchsorted(offsets, intervals.anchor, "right") - 1
            anchor_shift = (regions["start"].to_numpy() - offsets[:-1])[region_indices]
            region_keys = regions.select(["region", "row", "doc_id"]).take(
                region_indices
            )
            yield intervals.signature, *region_keys.columns, intervals.anchor + anchor_shift


def _copies(regions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a repeat row for each region that exactly matches one in an earlier document."""
    digests = scratch.table(
        regions.withColumn("shingles", F.unhex(F.sha2("shingles", 256)))
    )
    with_source = with_group_aggregates(
        digests, "shingles", "region", source=(F.min, id_sort_key())
    )
    return with_source.where("source.row != row").selectExpr(
        "region",
        "row",
        "start AS first",
        "last_start AS last",
        "source.doc_id AS source_id",
    )


def _match_earliest_sources(intervals: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the regions that share a signature with an earlier document.

    `elder` identifies the earliest such document. `leads` lists the earliest region for each
    signature, once per distinct alignment shift between the two texts.
    """
    occurrence = F.struct(id_sort_key().alias("age"), "region", "anchor")
    aggregates = F.min(occurrence).alias("source"), F.count("*").alias("holders")
    # Materialise so that Spark can split join partitions skewed by very common passages.
    earliest = scratch.table(
        intervals.groupBy("signature").agg(*aggregates).where("holders > 1")
    )
    shift = (F.col("source.anchor") - F.col("anchor")).alias("shift")
    alignments = F.collect_set(F.struct(F.col("source.region").alias("origin"), shift))
    matched = scratch.table(
        intervals.join(earliest, "signature")
        .where("source.age.row != row")
        .groupBy("region")
        .agg(F.min("source.age").alias("age"), alignments.alias("leads"))
        .select("region", F.coalesce("age.doc_id", "age.row").alias("elder"), "leads")
    )
    scratch.release(earliest)
    return matched


def _find_unresolved_regions(
    regions: DataFrame, repeats: DataFrame, options: PassageDedupOptions
) -> DataFrame:
    """Find regions not fully covered by `repeats`, with their `elder` and matched spans (`cuts`)."""
    region_window = Window.partitionBy("region").orderBy("first")
    preceding_window = region_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_gap = (
        F.col("first") > F.max("last").over(preceding_window) + options.min_words
    )
    coverage = (
        repeats.withColumn("follows_gap", follows_gap)
        .groupBy("region")
        .agg(
            F.count_if("follows_gap").alias("gaps"),
            F.min("first").alias("since"),
            F.max("last").alias("until"),
            F.collect_set(F.struct("first", "last")).alias("cuts"),
        )
    )
    has_uncovered_words = (
        "cuts IS NULL OR gaps > 0 OR start < since OR last_start > until"
    )
    unresolved = regions.join(coverage, "region", "left").where(has_uncovered_words)
    return unresolved.select("region", "elder", "cuts")


def _find_candidate_sources(unresolved: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each `family`, find regions that precede a member and share a signature with it."""
    signatures = intervals.join(unresolved.select("region", "family"), "region")
    signatures = signatures.groupBy("signature", "family").agg(
        F.max(id_sort_key()).alias("latest")
    )
    return intervals.join(signatures, "signature").where(
        id_sort_key() < F.col("latest")
    )


def _count_slices(size_col: str) -> Column:
    return F.ceil(F.col(size_col) / _SLICE_SHINGLES)


@dataclass(frozen=True)
class _TileJoiner:
    """Joins regions to their sources in tiles, shuffling about `wave_bytes` per pass."""

    regions: DataFrame
    options: PassageDedupOptions
    scratch: ScratchSpace
    wave_bytes: int

    def _sized(self, rows: DataFrame) -> DataFrame:
        size = F.col("last_start") - F.col("start") + self.options.width
        return rows.join(self.regions.select("region", size.alias("size")), "region")

    def in_families(self, targets: DataFrame) -> DataFrame:
        """Hash `elder` into a `family` bucket, as regions sharing it mostly need the same sources."""
        total_shingles = self._sized(targets).agg(F.sum("size")).first()[0] or 1
        n_buckets = math.ceil(total_shingles / _FAMILY_SHINGLES)
        return targets.withColumn(
            "family", F.pmod(F.xxhash64("elder"), F.lit(n_buckets))
        )

    def repeats(
        self, targets: DataFrame, sources: DataFrame, search: Callable
    ) -> DataFrame:
        """Run `search` on every pair of target and source slices within each `family`."""
        sources = (
            sources.select("family", "region")
            .distinct()
            .withColumn("is_source", F.lit(True))
        )
        targets = targets.drop("elder").withColumn("is_source", F.lit(False))
        members = targets.unionByName(sources, allowMissingColumns=True)
        members = self.scratch.table(self._sized(members))
        bucket_sizes = self.scratch.table(
            members.groupBy("family").agg(
                F.sum(F.when(~F.col("is_source"), F.col("size"))).alias("ours"),
                F.sum(F.when(F.col("is_source"), F.col("size"))).alias("theirs"),
            )
        )
        shuffled_shingles = F.col("ours") * _count_slices("theirs") + F.col(
            "theirs"
        ) * _count_slices("ours")
        shuffle_bytes = 4 * (bucket_sizes.agg(F.sum(shuffled_shingles)).first()[0] or 1)
        n_passes = math.ceil(shuffle_bytes / self.wave_bytes)
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, math.ceil(shuffle_bytes / n_passes / _TASK_BYTES))

        def assign_slices(size_col: str, is_same_side: Column) -> Column:
            hashed_slice = F.array(
                F.pmod(F.xxhash64("shingles"), _count_slices(size_col))
            )
            return F.explode(
                F.when(is_same_side, hashed_slice).otherwise(
                    F.sequence(F.lit(0), _count_slices(size_col) - 1)
                )
            )

        tiles = (
            members.join(bucket_sizes, "family")
            .join(self.regions, "region")
            .withColumn("our_slice", assign_slices("ours", ~F.col("is_source")))
            .withColumn("their_slice", assign_slices("theirs", F.col("is_source")))
            .withColumn("tile", F.xxhash64("family", "our_slice", "their_slice"))
            .select(
                "tile",
                "row",
                "doc_id",
                "start",
                "shingles",
                *targets.drop("family").columns,
            )
        )
        search = partial(search, self.options)
        results = []
        for pass_index in range(n_passes):
            pass_tiles = tiles.where(
                F.pmod("tile", F.lit(n_passes)) == pass_index
            ).repartition(n_tasks, "tile")
            results.append(
                self.scratch.table(
                    tasks.map_groups(pass_tiles, "tile", search, REPEAT_SCHEMA)
                )
            )
        self.scratch.release(members, bucket_sizes)
        return reduce(DataFrame.union, results)


def _find_repeats(
    blocks: BlockStore, options: PassageDedupOptions, scratch: ScratchSpace
) -> DataFrame:
    """Return each duplicate span's `row`, `first` and `last` passage start, and `source_id`."""
    frequencies = scratch.table(
        shingles.compute_document_frequencies(blocks, options.shingle_words)
    )
    regions = blocks.map_with(
        frequencies, partial(_find_candidate_regions, options), _REGION_SCHEMA
    )
    regions = scratch.table(
        regions.withColumn("region", F.monotonically_increasing_id())
    )
    scratch.release(frequencies)
    exact_duplicates = scratch.table(_copies(regions, scratch))
    originals = regions.join(exact_duplicates, "region", "anti")
    compute_intervals = partial(_compute_intervals, options)
    intervals = scratch.table(
        tasks.map_partitions(originals, compute_intervals, _INTERVAL_SCHEMA)
    )
    joiner = _TileJoiner(
        regions, options, scratch, max(blocks.n_bytes // 2, _MIN_WAVE_BYTES)
    )

    targets = joiner.in_families(_match_earliest_sources(intervals, scratch))
    earliest_sources = targets.select(
        "family", F.explode("leads.origin").alias("region")
    )
    repeats = joiner.repeats(targets, earliest_sources, repeats_of_leads)
    unresolved = scratch.table(
        _find_unresolved_regions(regions.join(targets, "region"), repeats, options)
    )
    if not unresolved.isEmpty():
        unresolved = joiner.in_families(unresolved)
        candidate_sources = _find_candidate_sources(unresolved, intervals)
        repeats = repeats.union(
            joiner.repeats(unresolved, candidate_sources, further_repeats)
        )
    scratch.release(regions, intervals)
    return repeats.union(exact_duplicates).drop("region")


def _remove_block_repeats(
    min_words: int, block: Block, repeats: pa.Table
) -> tasks.Columns:
    """Remove duplicate spans from a block's texts, and append word counts and the removed spans."""
    data, offsets = to_bytes(block.rows["text"])
    word_starts, _, word_offsets = find_word_spans(data, offsets)
    repeats = repeats.sort_by(
        [(name, "ascending") for name in ("row", "first", "source_id")]
    )
    doc_indices = repeats["row"].to_numpy() - block.row_numbers()[0]
    first, last = (
        word_offsets[doc_indices] + repeats[bound].to_numpy()
        for bound in ("first", "last")
    )
    first_indices, starts, stops = merge_spans(first, last + min_words)
    doc_indices = doc_indices[first_indices]
    byte_stops = np.minimum(
        np.append(word_starts, len(data))[stops], offsets[doc_indices + 1]
    )
    byte_counts = byte_stops - word_starts[starts]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    remaining_bytes = np.delete(data, concat_ranges(word_starts[starts], byte_counts))
    texts = to_binary_array(
        remaining_bytes, offsets - lengths_to_offsets(byte_counts)[span_offsets]
    ).view(pa.large_string())
    texts = pc.if_else(block.rows["text"].is_valid(), texts, None)
    source_ids = repeats["source_id"].combine_chunks().take(first_indices)
    spans = pa.StructArray.from_arrays(
        [starts - word_offsets[doc_indices], stops - starts, source_ids],
        ["first_word", "n_words", "source_id"],
    )
    rows = block.rows.set_column(block.rows.column_names.index("text"), "text", texts)
    removed_counts = segment_sums(stops - starts, span_offsets)
    return (
        *rows.columns,
        np.diff(word_offsets),
        removed_counts,
        to_list_array(spans, span_offsets),
    )


def _deduplicate_passages(rows: DataFrame, options: PassageDedupOptions) -> DataFrame:
    with workspace(rows.sparkSession, "passages") as scratch:
        blocks = BlockStore.store(rows, scratch)
        repeats = _find_repeats(blocks, options, scratch).select(
            get_block_id("row"), "*"
        )
        schema = StructType([*blocks.schema, *StructType.fromDDL(_REMOVAL_SCHEMA)])
        return materialize_to_parquet(
            blocks.map_with(
                repeats, partial(_remove_block_repeats, options.min_words), schema
            )
        )


def find_repeated_passages(
    documents: DataFrame, options: PassageDedupOptions = PassageDedupOptions()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `removed_words` and `spans` per input row.

    Each span has a zero-based `first_word`, `n_words`, and the `source_id` of an earlier document
    containing its start. Spans are removed with their trailing whitespace; other text is unchanged.

    Documents are ordered by `doc_id`, nulls last, with ties broken arbitrarily. Duplicates within
    a single document are kept, and matching ignores case and whitespace differences.
    Null texts and texts shorter than a passage pass through unchanged. Other columns are ignored,
    and empty input produces empty output.
    """
    return _deduplicate_passages(
        tasks.repartition_small_input(documents).select("doc_id", "text"), options
    )


def remove_repeated_passages(
    documents: DataFrame, options: PassageDedupOptions = PassageDedupOptions()
) -> DataFrame:
    """Remove duplicate passages, preserving all columns and dropping rows that lose every word."""
    rows = with_safe_column_names(tasks.repartition_small_input(documents))
    remaining = _deduplicate_passages(rows, options).where(
        "removed_words = 0 OR removed_words < n_words"
    )
    return remaining.select(*rows.columns).toDF(*documents.columns)


def run_substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = PassageDedupOptions.min_words
) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), PassageDedupOptions(min_words)
    )

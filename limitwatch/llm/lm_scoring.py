"""Train a Katz backoff n-gram language model on a corpus to score documents by likelihood.

1. Count all n-grams by shard and derive the Good-Turing discounts from the counts of counts.
2. Send each block the global counts of its n-grams. For each context, the block sums the
   discounted counts and the lower-order probabilities of the words that follow it. An n-gram with
   count c contributes 1/c of both per occurrence, so no task needs all successors of a context.
3. Aggregate these partial sums by shard and compute the backoff weights that normalize each
   context's probabilities to sum to exactly 1.

Step 2 can also score the training texts, which avoids shuffling their n-grams a second time.

Hashes do not compress, so after step 1 a context is identified by its index within its shard.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limitwatch.llm import parcels, tasks
from limitwatch.llm.arrays import (
    distinct_hashes,
    find_run_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from limitwatch.llm.blocks import Block, BlockStore, get_part_id, workspace
from limitwatch.llm.katz_model import (
    MIN_WAVE_BYTES,
    SCORE_SCHEMA,
    SHARD_SCHEMA,
    TEXT_BYTES_PER_SHARD,
    KatzModel,
    discounted_mass_by_count,
    in_wave,
    score_training_texts,
    count_waves,
    release_wave,
    score_documents,
    store_text_blocks,
)
from limitwatch.llm.ngrams import MAX_ORDER, START, NGramCounts, NGrams, ShardLayout
from limitwatch.llm.parcels import ADDRESS_SCHEMA, COUNTS, KEYS, PACKED_INTS_TYPE
from limitwatch.llm.tables import is_held_out, read_corpus_table
from limitwatch.runtime import ScratchSpace, repartition_for_tasks, resolve_output_dir
from limitwatch.sources.files import HadoopPath

ORDER = 3
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
_FOLDS, _HELD_OUT_FOLD = 7, 2
_SHARDS_PER_TASK = 6
_INDEX_CODEC = parcels.IntCodec(2, ascending=True)
# A frequency spectrum (counts of counts) holds an order's total count, the number of n-grams with
# each count from 1 to MAX_DISCOUNTED_COUNT + 1, and an overflow bucket for higher counts.
_COUNT_OF_COUNTS_SIZE = MAX_DISCOUNTED_COUNT + 3
_COUNTS_SCHEMA = f"{ADDRESS_SCHEMA}, counts {PACKED_INTS_TYPE}, contexts {PACKED_INTS_TYPE}, entries array<binary>, spectra array<long>"
# Sentinel `part` values for the per-shard rows, which share a table with the per-block replies.
_CONTEXTS_PART, _LONGEST_PART = -1, -2
# Sentinel `wave` value for the document scores, which share a table with the context sums.
_SCORES_WAVE = -1

# DuckDB query for all `run_lm_scoring` columns except `score`. Requires a `crc32` UDF.
BASE_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def good_turing_discounts(spectrum: np.ndarray) -> list[float]:
    """Return the Katz discount ratio for each count from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    Falls back to 1 (no discount) where irregular counts of counts give a ratio outside (0, 1).
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * spectrum[MAX_DISCOUNTED_COUNT + 1]
            / spectrum[1]
        )
        raw_ratios = (counts + 1) * spectrum[counts + 1] / (counts * spectrum[counts])
        ratios = (raw_ratios - correction) / (1 - correction)
    return [1.0, *np.where((ratios > 0) & (ratios < 1), ratios, 1.0).tolist(), 1.0]


def _count_block(
    shards: ShardLayout, wave: int, waves: int, block: Block
) -> tasks.Columns:
    keys_by_level, counts = [], []
    for keys in shards.keys_of_wave(block.rows["text"], wave, waves):
        run_offsets = find_run_offsets(keys)
        keys_by_level.append(keys[run_offsets[:-1]])
        counts.append(np.diff(run_offsets))
    *address, offsets = shards.address(block.number, keys_by_level)
    keys = np.concatenate(keys_by_level)
    counts = np.concatenate(counts)
    return *address, KEYS.pack(keys, offsets), COUNTS.pack(counts, offsets)


def _count_shard(
    shards: ShardLayout, min_count: int, received: pa.Table
) -> tasks.Columns:
    """Return counts and context indices per block, plus a row of shard entries and spectra."""
    shard = received["shard"][0].as_py()
    level = shard // shards.per_level
    keys, offsets = KEYS.unpack(received["keys"], np.uint64)
    keys, key_indices = distinct_hashes(keys)
    counts = np.bincount(key_indices, COUNTS.unpack(received["counts"])[0]).astype(
        np.int64
    )
    non_start_counts = counts[1:] if keys[0] == START else counts
    spectra = np.zeros((shards.order, _COUNT_OF_COUNTS_SIZE), np.int64)
    spectra[level] = np.bincount(
        np.minimum(non_start_counts, _COUNT_OF_COUNTS_SIZE - 1),
        None,
        _COUNT_OF_COUNTS_SIZE,
    )
    spectra[level, 0] = non_start_counts.sum()
    entries = NGramCounts(keys, counts)
    context_indices = key_indices.astype(np.int64)
    if level >= 2 and min_count > 1:
        keep_mask = (counts >= min_count) | (keys == START)
        entries = NGramCounts(keys[keep_mask], counts[keep_mask])
        context_indices = lengths_to_offsets(keep_mask)[key_indices]
        counts = counts * keep_mask
    is_highest_order = level == shards.order - 1
    return tasks.concat_with_null_padding(
        {
            "shard": received["shard"],
            "block": received["block"],
            "counts": COUNTS.pack(counts.take(key_indices), offsets),
            "contexts": (
                pa.nulls(len(received))
                if is_highest_order
                else _INDEX_CODEC.pack(context_indices, offsets)
            ),
        },
        {"shard": [shard], "entries": [entries.pack()], "spectra": [spectra.ravel()]},
    )


def _count_wave(
    blocks: BlockStore, shards: ShardLayout, min_count: int, wave: int, waves: int
) -> DataFrame:
    """Count the n-grams for one wave of shards and tag each reply with its block's `part`."""
    count_block_fn = partial(_count_block, shards, wave, waves)
    block_counts_df = blocks.map(
        count_block_fn,
        f"{ADDRESS_SCHEMA}, keys {PACKED_INTS_TYPE}, counts {PACKED_INTS_TYPE}",
    )
    n_tasks = math.ceil(shards.order * shards.per_level / waves / _SHARDS_PER_TASK)
    count_shard_fn = partial(_count_shard, shards, min_count)
    counts_df = tasks.map_groups(
        repartition_for_tasks(block_counts_df, n_tasks, "shard"),
        "shard",
        count_shard_fn,
        _COUNTS_SCHEMA,
    )
    shard_part = F.when(shards.has_contexts(), _CONTEXTS_PART).otherwise(_LONGEST_PART)
    return counts_df.withColumn("part", F.coalesce(get_part_id("block"), shard_part))


def _build_discounted_model(
    counts_df: DataFrame, folder: str, shards: ShardLayout
) -> KatzModel:
    spectra = np.zeros((shards.order, _COUNT_OF_COUNTS_SIZE), np.int64)
    shards_df = counts_df.where("part < 0")
    for flat_index, total in (
        shards_df.select(F.posexplode("spectra")).groupBy("pos").sum("col").collect()
    ):
        spectra.flat[flat_index] = total
    discounts = [*map(good_turing_discounts, spectra)]
    unigram_spectrum = spectra[0].tolist()
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return KatzModel(
        folder=folder,
        shards_per_level=shards.per_level,
        n_buckets=n_partitions,
        train_tokens=unigram_spectrum[0],
        vocabulary_size=sum(unigram_spectrum[1:]),
        unknown_count=float(
            discounted_mass_by_count([*discounts[0], 1.0])[1:] @ unigram_spectrum[1:]
        ),
        discounts=discounts,
    )


def _context_sums(
    model: KatzModel,
    block: Block,
    ngrams: NGrams,
    counts: list[np.ndarray],
    replies: pa.Table,
) -> dict[str, Sequence]:
    """Compute this block's partial sums for each context.

    `kept` is the sum of discounted counts, and `taken` is the sum of lower-order probabilities.
    """
    shard_indices, _ = _INDEX_CODEC.unpack(
        replies.select(["shard", "contexts"]).sort_by("shard")["contexts"]
    )
    lower_order_probs, keys, sums = model.word_probability(counts[0][1:]), [], []
    for level in range(1, model.order):
        ngram_counts, local_indices = counts[level][1:], ngrams.places[level - 1][
            :-1
        ].astype(np.int64)
        # Start markers and n-grams missing from the model contribute zero.
        occurrences = np.where(ngram_counts > 0, ngram_counts, np.inf)
        occurrences[ngrams.offsets[1:-1] - 1] = np.inf
        discounted_counts = ngram_counts - model.freed(level, ngram_counts)
        discounted_sums, lower_order_sums = (
            np.bincount(local_indices, terms / occurrences)
            for terms in (discounted_counts, lower_order_probs)
        )
        used_indices = np.flatnonzero(lower_order_sums > 0)
        keys.append(ngrams.keys[level - 1][used_indices])
        sums.append(
            (
                shard_indices[used_indices],
                discounted_sums[used_indices],
                lower_order_sums[used_indices],
            )
        )
        shard_indices = shard_indices[len(ngrams.keys[level - 1]) :]
        lower_order_probs = discounted_counts / np.maximum(counts[level - 1][:-1], 1)
    shard_ids, block_ids, offsets = model.shards.address(block.number, keys)
    context_indices, discounted_sums, lower_order_sums = map(np.concatenate, zip(*sums))
    return {
        "shard": shard_ids,
        "block": block_ids,
        "contexts": _INDEX_CODEC.pack(context_indices, offsets),
        "kept": to_binary_array(discounted_sums, offsets),
        "taken": to_binary_array(lower_order_sums, offsets),
    }


def _sum_block(
    model: KatzModel, scored: bool, block: Block, replies: pa.Table
) -> tasks.Columns:
    """Return the block's context sums by shard and, if `scored`, one score row per text."""
    ngrams = NGrams.of(block.rows["text"], model.order)
    counts = ngrams.counts(replies)
    scores = [score_training_texts(model, block, ngrams, counts)] if scored else []
    return tasks.concat_with_null_padding(
        _context_sums(model, block, ngrams, counts, replies), *scores
    )


def _compute_shard_backoffs(shard: pa.Table, sums: pa.Table) -> tasks.Columns:
    """Compute the log10 backoff weight of each context in a shard.

    The weight redistributes the probability mass freed by discounting to the words that back off
    to the lower-order context.
    """
    counts = NGramCounts.unpack(shard["entries"][0].as_py()).counts
    context_indices, _ = _INDEX_CODEC.unpack(sums["contexts"])
    discounted_sums, lower_order_sums = (
        np.bincount(
            context_indices, parcels.contents(sums, col_name, np.float64), len(counts)
        )
        for col_name in ("kept", "taken")
    )
    leftover_mass, normalizer = np.maximum(
        [1 - discounted_sums / counts, 1 - lower_order_sums], np.finfo(float).eps
    )
    backoffs = np.log10(leftover_mass / normalizer).astype("<f8")
    return shard["shard"], shard["entries"], [zstandard.compress(backoffs.tobytes(), 1)]


def _sum_wave(
    blocks: BlockStore,
    counts_df: DataFrame,
    model: KatzModel,
    wave: int,
    waves: int,
    scored: bool,
) -> DataFrame:
    """Compute the context sums for one wave of blocks, tagged with the target shard's `wave`."""
    replies_df = counts_df.where(in_wave(wave, waves)).select(
        "shard", "block", "counts", "contexts"
    )
    schema = f"{ADDRESS_SCHEMA}, contexts {PACKED_INTS_TYPE}, kept binary, taken binary"
    if scored:
        schema = f"{schema}, {SCORE_SCHEMA}"
    wave_blocks = blocks.where(in_wave(wave, waves))
    sums_df = wave_blocks.map_with(
        replies_df, partial(_sum_block, model, scored), schema
    )
    return sums_df.withColumn(
        "wave", F.coalesce(model.shards.wave(waves), F.lit(_SCORES_WAVE))
    )


def _store_contexts(
    blocks: BlockStore,
    count_dfs: list[DataFrame],
    model: KatzModel,
    waves: int,
    scratch: ScratchSpace,
    scores_folder: str | None,
) -> None:
    """Insert all lower-order n-grams and their backoff weights into the model table."""
    counts_df = reduce(DataFrame.union, count_dfs)
    sum_dfs = []
    for wave in range(waves):
        wave_sums_df = _sum_wave(
            blocks, counts_df, model, wave, waves, scored=bool(scores_folder)
        )
        sum_dfs.append(scratch.table(wave_sums_df, split_by="wave"))
        release_wave(scratch, wave, waves, blocks.table, *count_dfs)
    if scores_folder:
        scores_df = reduce(DataFrame.union, sum_dfs).where(
            F.col("wave") == _SCORES_WAVE
        )
        scores_df.select(StructType.fromDDL(SCORE_SCHEMA).names).write.parquet(
            scores_folder
        )
    contexts_df = counts_df.where(F.col("part") == _CONTEXTS_PART).select(
        "shard", "entries"
    )
    with model.table_name(counts_df.sparkSession) as table_name:
        for wave in range(waves):
            tasks.map_cogroups(
                contexts_df.where(model.shards.in_wave(wave, waves)),
                reduce(DataFrame.union, sum_dfs).where(F.col("wave") == wave),
                "shard",
                _compute_shard_backoffs,
                SHARD_SCHEMA,
            ).write.insertInto(table_name)
            scratch.release_part("wave", wave, *sum_dfs)


def _store_highest_order(
    count_dfs: list[DataFrame], model: KatzModel, scratch: ScratchSpace
) -> None:
    """Insert the highest-order n-grams without backoff weights, since they are never contexts."""
    with model.table_name(count_dfs[0].sparkSession) as table_name:
        for counts_df in count_dfs:
            highest_order_df = counts_df.where(F.col("part") == _LONGEST_PART)
            highest_order_df.select(
                "shard", "entries", F.lit(None).cast("binary")
            ).write.insertInto(table_name)
            scratch.release_part("part", _LONGEST_PART, counts_df)


def train_katz_model(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    min_count: int = 2,
    wave_bytes: int = MIN_WAVE_BYTES,
    scores_folder: str | None = None,
) -> KatzModel:
    """Train a model on each document's full `text` and save it to `folder`, which must be new.

    Unigrams and bigrams are never pruned. Higher-order n-grams that occur fewer than `min_count`
    times are counted and then pruned, with their full count reassigned to the backoff, as Katz
    recommends for singletons. Null text is treated as empty, and rows are not deduplicated. A model
    trained on empty input treats every token as unknown, with probability 1.

    If `scores_folder` is set, the `score_documents` output for the training documents is written
    there as Parquet; that folder must also be new. Scoring reuses the training counts when
    `order > 1` and `min_count <= 1` (no pruning).
    """
    spark = documents.sparkSession
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    if HadoopPath(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    # A unigram model skips the step that sends global counts back to the blocks.
    reuse_counts = order > 1 and min_count <= 1
    with workspace(spark, "ngrams") as scratch:
        blocks = store_text_blocks(documents, order, scratch)
        shards = ShardLayout(order, blocks.shards(TEXT_BYTES_PER_SHARD))
        waves = count_waves(blocks.n_bytes, wave_bytes)
        # Count in fewer waves: each scans all texts, and can use the space the sums occupy later.
        n_count_waves = math.ceil(waves / 2)
        count_dfs = [
            scratch.table(
                _count_wave(blocks, shards, min_count, wave, n_count_waves),
                split_by="part",
            )
            for wave in range(n_count_waves)
        ]
        model = _build_discounted_model(
            reduce(DataFrame.union, count_dfs), folder, shards
        )
        _store_highest_order(count_dfs, model, scratch)
        if order > 1:
            _store_contexts(
                blocks,
                count_dfs,
                model,
                waves,
                scratch,
                scores_folder if reuse_counts else None,
            )
    model.save(spark)
    if scores_folder and not reuse_counts:
        score_documents(documents, model, wave_bytes=wave_bytes).write.parquet(
            scores_folder
        )
    return model


def run_lm_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, order: int = ORDER
) -> DataFrame:
    """Train an n-gram model with one seventh of the documents held out, then score all documents.

    No n-grams are pruned. Each run saves the model to a new folder, from which it can be loaded
    with `KatzModel.load`.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(_FOLDS, _HELD_OUT_FOLD)
    model_folder = f"{resolve_output_dir(spark, out_dir, 'language_model')}/katz-{uuid.uuid4().hex[:8]}"
    train_scores_folder = resolve_output_dir(spark, None, "scores")
    model = train_katz_model(
        documents.where(~held_out),
        model_folder,
        order,
        min_count=1,
        scores_folder=train_scores_folder,
    )
    scores_df = spark.read.parquet(train_scores_folder).union(
        score_documents(documents.where(held_out), model)
    )
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

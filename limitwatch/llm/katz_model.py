"""Storage and document scoring for an n-gram language model with Katz backoff.

    P(w | h) = d(c(hw)) c(hw) / c(h)      if the model contains the n-gram hw
             = alpha(h) P(w | h')         otherwise, where h' is h without its first token

The probability mass that the discounts d remove from unigrams is assigned to unknown words.

The model is a table with one row per shard (a range of n-gram hashes), bucketed by shard. Lookup
requests are shuffled to the table, which is itself never shuffled, broadcast or collected. Scoring
looks up the counts first, then the backoff weights alpha for only the contexts that need them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import product
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.llm import parcels, tasks
from limitwatch.llm.arrays import (
    search_sorted_hashes,
    to_binary_array,
    lengths_to_offsets,
    is_run_start,
    segment_sums,
    to_list_array,
)
from limitwatch.llm.blocks import NUM_PARTS, Block, BlockStore, get_part_id, workspace
from limitwatch.llm.ngrams import NGramCounts, NGrams, ShardLayout
from limitwatch.llm.parcels import ADDRESS_SCHEMA, COUNTS, KEYS, PACKED_INTS_TYPE
from limitwatch.llm.tables import select_id_and_text
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.files import HadoopPath

# N-grams take several times the space of their source text, so each step runs in sequential batches
# (waves) bounded by these two limits. Only one wave's shuffle files exist at a time.
MAX_WAVES = NUM_PARTS
MIN_WAVE_BYTES = 128 << 20
# Minimum mass subtracted from every count, even if undiscounted, so that every context can back off.
MIN_BACKOFF_MASS = 0.01
TEXT_BYTES_PER_SHARD = 6 << 20
SHARD_SCHEMA = "shard long, entries array<binary>, backoffs binary"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BLOCK_BYTES_FOR_ALL_ORDERS = 8 << 20
_PARTIAL_SCORE_SCHEMA = (
    f"{ADDRESS_SCHEMA}, keys {PACKED_INTS_TYPE}, doc_ids array<long>, n_tokens binary, n_known binary, "
    "base_scores binary, logs binary, slots binary, places binary"
)


def store_text_blocks(
    documents: DataFrame, order: int, scratch: ScratchSpace
) -> BlockStore:
    """Store texts in blocks sized to hold the same number of n-grams regardless of model order."""
    texts = select_id_and_text(tasks.repartition_small_input(documents))
    return BlockStore.store(
        texts, scratch, _BLOCK_BYTES_FOR_ALL_ORDERS // order, in_parts=True
    )


def count_waves(n_bytes: int, wave_bytes: int) -> int:
    """Return the number of waves used to process the n-grams of `n_bytes` of text."""
    return min(max(1, math.ceil(n_bytes / wave_bytes)), MAX_WAVES)


def in_wave(wave: int, waves: int) -> Column:
    """Return a predicate matching rows whose `part` belongs to the given wave."""
    return F.col("part").isin(*range(wave, NUM_PARTS, waves))


def release_wave(
    scratch: ScratchSpace, wave: int, waves: int, *tables: DataFrame
) -> None:
    """Delete this wave's partitions from tables partitioned by `part`."""
    for part in range(wave, NUM_PARTS, waves):
        scratch.release_part("part", part, *tables)


def discounted_mass_by_count(discounts: list[float]) -> np.ndarray:
    """Return the mass removed by discounting, indexed by count starting from 0."""
    return np.maximum(
        np.arange(len(discounts)) * (1 - np.array(discounts)), MIN_BACKOFF_MASS
    )


@dataclass(frozen=True)
class KatzModel:
    """Table location and metadata of a stored Katz backoff model.

    `discounts[n - 1][c]` is the fraction of a count c that an n-gram retains; the last entry applies
    to all larger counts. `unknown_count` is the total mass discounted from unigrams. The n-grams of
    each order are stored in `shards_per_level` shards.
    """

    folder: str
    shards_per_level: int
    n_buckets: int
    train_tokens: int
    vocabulary_size: int
    unknown_count: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def shards(self) -> ShardLayout:
        return ShardLayout(self.order, self.shards_per_level)

    @property
    def text_bytes(self) -> int:
        """The amount of text, in bytes, that the shard layout was sized for."""
        return TEXT_BYTES_PER_SHARD * self.shards_per_level

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a fully trained model from `folder`."""
        metadata = json.loads((HadoopPath(spark, folder) / "model.json").read_text())
        if "shards_per_level" not in metadata:
            raise ValueError(
                f"the model in {folder} has an earlier layout; train it again"
            )
        return cls(**metadata | {"folder": folder})

    def save(self, spark: SparkSession) -> None:
        HadoopPath(spark, self.folder).create_text(
            "model.json", json.dumps(asdict(self), indent=1)
        )

    @contextmanager
    def table_name(self, spark: SparkSession) -> Iterator[str]:
        """Temporarily register the table, since Spark reads bucketing metadata only from the catalog."""
        name = f"ngrams_{uuid.uuid4().hex}"
        location = unquote((HadoopPath(spark, self.folder) / "ngrams").uri()).replace(
            "'", r"\'"
        )
        spark.sql(
            f"CREATE TABLE {name} ({SHARD_SCHEMA}) USING parquet "
            f"CLUSTERED BY (shard) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")

    def freed(self, level: int, counts: np.ndarray) -> np.ndarray:
        """Return the mass discounted from each count for n-grams of order `level` + 1."""
        return discounted_mass_by_count(self.discounts[level]).take(counts, mode="clip")

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        if not self.train_tokens:
            return np.ones(len(counts))
        adjusted_counts = np.where(
            counts > 0, counts - self.freed(0, counts), self.unknown_count
        )
        return adjusted_counts / self.train_tokens


def _build_count_requests(
    shards: ShardLayout, wave: int, waves: int, block: Block
) -> tasks.Columns:
    keys_by_level = shards.keys_of_wave(block.rows["text"], wave, waves)
    keys_by_level = [keys.compress(is_run_start(keys)) for keys in keys_by_level]
    *address, offsets = shards.address(block.number, keys_by_level)
    return *address, KEYS.pack(np.concatenate(keys_by_level), offsets)


def _look_up_counts(shard: pa.Table, requests: pa.Table) -> tasks.Columns:
    if not len(requests):
        return []
    lookup_keys, offsets = KEYS.unpack(requests["keys"], np.uint64)
    counts = np.zeros(len(lookup_keys), np.int64)
    for entries in map(NGramCounts.unpack, shard["entries"].to_pylist()):
        counts = np.append(entries.counts, 0)[
            search_sorted_hashes(entries.keys, lookup_keys)
        ]
    n_misses = np.diff(np.searchsorted(np.flatnonzero(counts == 0), offsets))
    address = requests["shard"], requests["block"]
    return *address, COUNTS.pack(counts, offsets), np.diff(offsets), n_misses


def _counts(
    blocks: BlockStore, model: KatzModel, table: DataFrame, waves: int
) -> Iterator[DataFrame]:
    """Yield the blocks' n-gram counts per wave, with lookup (`asked`) and miss (`missed`) totals.

    Each wave covers a separate shard range, so the model is read once. Input much larger than the
    model is instead split across several passes, which reduces the load on each shard.
    """
    n_passes = min(waves, max(1, blocks.n_bytes // model.text_bytes))
    waves = math.ceil(waves / n_passes)
    schema = f"{ADDRESS_SCHEMA}, counts {PACKED_INTS_TYPE}, asked long, missed long"
    for pass_index, wave in product(range(n_passes), range(waves)):
        build_requests = partial(_build_count_requests, model.shards, wave, waves)
        requests = blocks.where(in_wave(pass_index, n_passes)).map(
            build_requests, f"{ADDRESS_SCHEMA}, keys {PACKED_INTS_TYPE}"
        )
        shards = table.where(model.shards.in_wave(wave, waves)).select(
            "shard", "entries"
        )
        yield tasks.map_cogroups(shards, requests, "shard", _look_up_counts, schema)


def _unweighted_log_probs(
    model: KatzModel, counts: list[np.ndarray], positions: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return log10 probabilities without backoff weights, and the tokens needing a weight per level."""
    probabilities = np.empty(len(positions))
    remaining = np.arange(len(positions))
    backoff_tokens = [remaining[:0]] * model.order
    for level in range(model.order - 1, 0, -1):
        indices = positions[remaining]
        ngram_counts = counts[level][indices]
        context_counts = counts[level - 1][indices - 1]
        probabilities[remaining] = (
            ngram_counts - model.freed(level, ngram_counts)
        ) / np.maximum(context_counts, 1)
        unseen = np.flatnonzero(ngram_counts == 0)
        remaining = remaining[unseen]
        # An unseen context backs off entirely to the shorter context, so it needs no weight.
        backoff_tokens[level - 1] = remaining[context_counts[unseen] > 0]
    probabilities[remaining] = model.word_probability(counts[0][positions[remaining]])
    return np.log10(probabilities), backoff_tokens


def _unigram_totals(
    model: KatzModel, word_counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's in-vocabulary token count and baseline unigram score."""
    base_log_probs = np.log10(
        (word_counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
    )
    return segment_sums(word_counts > 0, offsets), np.add.reduceat(
        base_log_probs, offsets[:-1]
    )


def score_training_texts(
    model: KatzModel, block: Block, ngrams: NGrams, counts: list[np.ndarray]
) -> dict[str, Sequence]:
    """Return the `SCORE_SCHEMA` columns for training texts.

    The model contains all of their n-grams, so no backoff is needed.
    """
    positions = ngrams.predicted()
    offsets = lengths_to_offsets(np.diff(ngrams.offsets) - 1)
    log_probs, _ = _unweighted_log_probs(model, counts, positions)
    n_known, base_scores = _unigram_totals(model, counts[0][positions], offsets)
    return {
        "doc_id": block.rows["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": n_known,
        "base_score": base_scores,
        "score": np.add.reduceat(log_probs, offsets[:-1]),
    }


def _compute_partial_scores(
    model: KatzModel, per_token: bool, block: Block, replies: pa.Table
) -> tasks.Columns:
    """Return the block's backoff weight requests, followed by one row of unweighted scores.

    In that row, `logs` holds one log probability per token or per text. The fetched weights at
    indices `places` must be added to the log probabilities at indices `slots`.
    """
    ngrams = NGrams.of(block.rows["text"], model.order)
    counts = ngrams.counts(replies)
    positions = ngrams.predicted()
    offsets = lengths_to_offsets(np.diff(ngrams.offsets) - 1)
    log_probs, backoff_tokens = _unweighted_log_probs(model, counts, positions)

    contexts, weight_indices = [], []
    for keys, key_indices, tokens in zip(ngrams.keys, ngrams.places, backoff_tokens):
        context_indices, inverse = np.unique(
            key_indices[positions[tokens] - 1], return_inverse=True
        )
        weight_indices.append(inverse + sum(map(len, contexts)))
        contexts.append(keys[context_indices])
    shards, blocks, request_offsets = model.shards.address(block.number, contexts)

    n_known, base_scores = _unigram_totals(model, counts[0][positions], offsets)
    score_indices = np.concatenate(backoff_tokens)
    if not per_token:
        log_probs = np.add.reduceat(log_probs, offsets[:-1])
        score_indices = np.searchsorted(offsets, score_indices, "right") - 1
    return tasks.concat_with_null_padding(
        {
            "shard": shards,
            "block": blocks,
            "keys": KEYS.pack(np.concatenate(contexts), request_offsets),
        },
        {
            "block": [block.number],
            "doc_ids": to_list_array(
                block.rows["doc_id"].combine_chunks(), [0, len(block.rows)]
            ),
            "n_tokens": [np.diff(offsets).tobytes()],
            "n_known": [n_known.tobytes()],
            "base_scores": [base_scores.tobytes()],
            "logs": [log_probs.tobytes()],
            "slots": [score_indices.astype(np.int32).tobytes()],
            "places": [np.concatenate(weight_indices).astype(np.int32).tobytes()],
        },
    )


def _look_up_backoffs(shard: pa.Table, requests: pa.Table) -> tasks.Columns:
    if not len(requests):
        return []
    lookup_keys, offsets = KEYS.unpack(requests["keys"], np.uint64)
    indices = search_sorted_hashes(
        NGramCounts.unpack(shard["entries"][0].as_py()).keys, lookup_keys
    )
    backoffs = np.frombuffer(zstandard.decompress(shard["backoffs"][0].as_py()), "<f8")
    return (
        requests["shard"],
        requests["block"],
        to_binary_array(backoffs[indices], offsets),
    )


def _finalize_block_scores(
    per_token: bool, draft: pa.Table, replies: pa.Table
) -> tasks.Columns:
    read_column = partial(parcels.contents, draft)
    backoffs = parcels.unpack_replies(replies, "backoffs", np.float64)[
        read_column("places", np.int32)
    ]
    log_probs = read_column("logs", np.float64)
    n_tokens = read_column("n_tokens", np.int64)
    log_probs = log_probs + np.bincount(
        read_column("slots", np.int32), backoffs, len(log_probs)
    )
    doc_ids = draft["doc_ids"][0].values
    offsets = lengths_to_offsets(n_tokens)
    columns = (
        doc_ids,
        n_tokens,
        read_column("n_known", np.int64),
        read_column("base_scores", np.float64),
    )
    if per_token:
        return (
            *columns,
            np.add.reduceat(log_probs, offsets[:-1]),
            to_list_array(log_probs, offsets),
        )
    return *columns, log_probs


def _finalize_scores(
    partial_scores: DataFrame, contexts: DataFrame, per_token: bool
) -> DataFrame:
    requests = partial_scores.where("shard IS NOT NULL").select(
        "shard", "block", "keys"
    )
    reply_schema = f"{ADDRESS_SCHEMA}, backoffs binary"
    replies = tasks.map_cogroups(
        contexts, requests, "shard", _look_up_backoffs, reply_schema
    )
    schema = (
        f"{SCORE_SCHEMA}, token_scores array<double>" if per_token else SCORE_SCHEMA
    )
    block_scores = partial_scores.where("shard IS NULL").drop("shard", "keys")
    return tasks.map_cogroups(
        block_scores,
        replies,
        "block",
        partial(_finalize_block_scores, per_token),
        schema,
    )


def score_documents(
    documents: DataFrame,
    model: KatzModel,
    per_token: bool = False,
    wave_bytes: int = MIN_WAVE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the log10 probability of the whole text, and `base_score` is a unigram baseline with
    add-one smoothing. `per_token` adds the per-token log probabilities as `token_scores`. Null or
    empty text is scored as just the end token. Null and duplicate ids are preserved, other columns
    are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    output_dir = resolve_output_dir(spark, None, "scores")
    with workspace(spark, "scoring") as scratch, model.table_name(spark) as table_name:
        blocks = store_text_blocks(documents, model.order, scratch)
        table = spark.table(table_name)
        waves = count_waves(blocks.n_bytes, wave_bytes)
        score_block = partial(_compute_partial_scores, model, per_token)
        # Each task holds its shard range in memory, so a large model needs waves even for small input.
        max_bytes = max(blocks.n_bytes, model.text_bytes)
        lookup_waves = count_waves(max_bytes, wave_bytes)
        counts = [*map(scratch.table, _counts(blocks, model, table, lookup_waves))]
        replies = reduce(DataFrame.union, counts).withColumn(
            "part", get_part_id("block")
        )
        # The lower the miss rate, the more waves can share a single fetch of backoff weights.
        miss_rate = replies.agg(F.sum("missed") / F.sum("asked")).first()[0] or 0
        n_fetches = min(
            max(1, math.ceil(miss_rate * lookup_waves * blocks.n_bytes / max_bytes)),
            waves,
        )
        for fetch_index in range(n_fetches):
            partial_scores = []
            for wave in range(fetch_index, waves, n_fetches):
                wave_replies = replies.where(in_wave(wave, waves)).select(
                    "shard", "block", "counts"
                )
                wave_blocks = blocks.where(in_wave(wave, waves))
                partial_scores.append(
                    scratch.table(
                        wave_blocks.map_with(
                            wave_replies, score_block, _PARTIAL_SCORE_SCHEMA
                        )
                    )
                )
                release_wave(scratch, wave, waves, blocks.table)
            contexts = table.where(model.shards.has_contexts())
            scores = _finalize_scores(
                reduce(DataFrame.union, partial_scores), contexts, per_token
            )
            scores.write.mode("append").parquet(output_dir)
            scratch.release(*partial_scores)
    return spark.read.parquet(output_dir)

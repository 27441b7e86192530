"""Compute the corpus-wide document frequency of each word shingle."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from limitwatch.llm import tasks
from limitwatch.llm.arrays import (
    distinct_hashes,
    find_run_offsets,
    argsort_hashes,
    offsets_to_segment_ids,
    is_run_start,
    segment_sums,
)
from limitwatch.llm.blocks import Block, BlockStore
from limitwatch.llm.parcels import (
    ADDRESS_SCHEMA,
    COUNTS,
    KEYS,
    PACKED_INTS_TYPE,
    get_shard_ids,
)
from limitwatch.llm.words import HashSequences, hash_shingles, hash_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
_TEXT_BYTES_PER_SHARD = 6 << 20


def compute_block_shingles(block: Block, width: int) -> HashSequences:
    """Hash the shingles of each text in a block, ignoring case and whitespace differences."""
    return hash_shingles(hash_words(pc.utf8_lower(block.rows["text"])), width)


def _count_block_shingles(width: int, n_shards: int, block: Block) -> tasks.Columns:
    shingles = compute_block_shingles(block, width)
    order = argsort_hashes(shingles.values)
    hashes = shingles.values[order]
    doc_indices = offsets_to_segment_ids(shingles.offsets)[order]
    run_offsets = find_run_offsets(hashes)
    keys = hashes[run_offsets[:-1]]
    counts = segment_sums(is_run_start(hashes, doc_indices), run_offsets)
    shard_ids = get_shard_ids(keys, n_shards)
    offsets = find_run_offsets(shard_ids)
    address = shard_ids[offsets[:-1]], np.full(len(offsets) - 1, block.number)
    return *address, KEYS.pack(keys, offsets), COUNTS.pack(counts, offsets)


def _sum_shard_counts(received: pa.Table) -> tasks.Columns:
    keys, offsets = KEYS.unpack(received["keys"], np.uint64)
    _, inverse = distinct_hashes(keys)
    totals = np.bincount(inverse, COUNTS.unpack(received["counts"])[0]).astype(np.int64)
    return received["shard"], received["block"], COUNTS.pack(totals[inverse], offsets)


def compute_document_frequencies(blocks: BlockStore, width: int) -> DataFrame:
    """Compute shingle document frequencies, packed into one message per shard and block."""
    count_shingles = partial(
        _count_block_shingles, width, blocks.shards(_TEXT_BYTES_PER_SHARD)
    )
    counts = blocks.map(
        count_shingles,
        f"{ADDRESS_SCHEMA}, keys {PACKED_INTS_TYPE}, counts {PACKED_INTS_TYPE}",
    )
    return tasks.map_groups(
        counts,
        "shard",
        _sum_shard_counts,
        f"{ADDRESS_SCHEMA}, frequencies {PACKED_INTS_TYPE}",
    )


def read_frequencies(shingles: HashSequences, messages: pa.Table) -> np.ndarray:
    """Return the document frequency for each shingle position in a block."""
    frequencies, _ = COUNTS.unpack(messages.sort_by("shard")["frequencies"])
    return frequencies.astype(np.float32)[distinct_hashes(shingles.values)[1]]

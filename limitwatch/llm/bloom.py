"""A Bloom filter that identifies potentially duplicated hashes in a table.

Each row increments three cells. A duplicate hash increments all of its cells at least twice, so a
row is guaranteed to be unique if any of its cells has a count of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.arrays import find_run_offsets, to_binary_array, to_bytes

# With three hashes per row, this gives a false positive rate of about 1%.
CELLS_PER_ROW = 12
NUM_HASHES = 3
CELLS_PER_SHARD = 1 << 18


def _cell_indices(digests: pa.Array, n_cells: int) -> np.ndarray:
    """Derive cell indices from the first `NUM_HASHES` 64-bit words of each SHA-256 digest."""
    words = to_bytes(digests)[0].view("<u8").reshape(-1, 4)
    return (words[:, :NUM_HASHES] % np.uint64(n_cells)).astype(np.int64)


def _mark_cells(n_cells: int, batch: pa.RecordBatch) -> tasks.Columns:
    """Group a batch's cell increments by shard, capped at two per cell as more have no effect."""
    cells, counts = np.unique(
        _cell_indices(batch["digest"], n_cells), return_counts=True
    )
    shard_ids, local_indices = np.divmod(
        np.repeat(cells, np.minimum(counts, 2)), CELLS_PER_SHARD
    )
    offsets = find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], to_binary_array(
        local_indices.astype(np.int32), offsets
    )


def _merge(marks: pa.Table) -> tasks.Columns:
    counts = np.bincount(
        to_bytes(marks["cells"])[0].view(np.int32), minlength=CELLS_PER_SHARD
    )
    return marks["shard"][:1], [np.packbits(counts > 1, bitorder="little").tobytes()]


class DuplicateBloomFilter:
    """A bitmap of at most `max_bytes`, with a bit set for each cell incremented at least twice.

    Construction makes the first pass over `rows`, which must have a binary SHA-256 `digest` column.
    Exceeding the filter's capacity raises the false positive rate but never causes false negatives.
    """

    def __init__(self, rows: DataFrame, n_rows: int, max_bytes: int):
        n_bytes = min(n_rows * CELLS_PER_ROW // 8 + 1, max_bytes)
        increments_df = tasks.map_batches(
            rows.select("digest"),
            partial(_mark_cells, 8 * n_bytes),
            "shard long, cells binary",
        )
        bits = np.zeros(n_bytes, np.uint8)
        shards_df = tasks.map_groups(
            increments_df, "shard", _merge, "shard long, bits binary"
        )
        for shard_id, shard_bits in shards_df.collect():
            shard_view = bits[shard_id * len(shard_bits) :][: len(shard_bits)]
            shard_view[:] = np.frombuffer(shard_bits, np.uint8, len(shard_view))
        self._bits = rows.sparkSession.sparkContext.broadcast(bits)

    def may_repeat(self) -> Column:
        """Return the second-pass predicate, false only if the `digest` is guaranteed unique."""
        broadcast_bits = self._bits

        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bits = broadcast_bits.value
            for digests in batches:
                cells = _cell_indices(digests, 8 * len(bits))
                yield pa.array((bits[cells >> 3] >> (cells & 7) & 1).all(axis=1))

        return F.arrow_udf(probe, "boolean")("digest")

    def release(self) -> None:
        """Destroy the broadcast bitmap. The filter cannot be probed afterwards."""
        self._bits.destroy()

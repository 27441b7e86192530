"""Block-based document storage for jobs that make multiple passes over the same text.

A block is a few megabytes of rows serialized into one compressed value. Blocks are immutable, so
results of corpus-wide lookups can be mapped back to them by position alone. Each row is also
assigned a unique row ID, independent of its `doc_id`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limitwatch.llm import tasks
from limitwatch.llm.arrays import to_bytes, to_list_array
from limitwatch.runtime import ScratchSpace, session_settings

BLOCK_BYTES = 4 << 20
NUM_PARTS = 6
_ROW_BITS, _BLOCK_BITS = 14, 20
_LOW_FOOTPRINT_CONF = {
    # Clean up a step's shuffle files as soon as its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit each Arrow batch sent to Python workers to a few blocks.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * BLOCK_BYTES),
    # Parquet writers and readers buffer a whole row group, which is at least 100 rows by default.
    "parquet.block.size": str(2 * BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
    # Column statistics would make the writer also retain each row group's min and max block.
    "parquet.column.statistics.enabled#content": "false",
}


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[ScratchSpace]:
    """Yield scratch space for a multi-step job, with settings that limit memory and disk usage."""
    with session_settings(spark, _LOW_FOOTPRINT_CONF), ScratchSpace(
        spark, job
    ) as scratch:
        yield scratch


def get_block_id(row_id_col: str) -> Column:
    """Extract the block ID from a row ID."""
    return F.shiftright(row_id_col, _ROW_BITS).alias("block")


def get_part_id(block_id_col: str) -> Column:
    """Return a block's part ID. Each task's blocks are assigned to parts round-robin."""
    return (F.col(block_id_col) + F.shiftright(block_id_col, _BLOCK_BITS)) % NUM_PARTS


class Block(NamedTuple):
    number: int
    rows: pa.Table

    def row_numbers(self) -> np.ndarray:
        return (self.number << _ROW_BITS) + np.arange(len(self.rows))


def _serialize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_id, batch in enumerate(
        tasks.rebatch_by_text_size(batches, block_bytes, 1 << _ROW_BITS), first_block_id
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        doc_ids = to_list_array(
            batch["doc_id"].cast(pa.int64()), np.array([0, len(batch)])
        )
        n_bytes = len(to_bytes(batch["text"])[0]) + len(batch)
        yield [block_id], doc_ids, [n_bytes], [sink.getvalue().to_pybytes()]


def _deserialize_blocks(serialized: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block_id, content in zip(
        serialized["block"].to_pylist(), serialized["content"]
    ):
        yield Block(
            block_id,
            pa.ipc.open_stream(content.as_buffer(), options=options).read_all(),
        )


@dataclass(frozen=True)
class BlockStore:
    """A table of serialized blocks, with their row schema, total row count and total text bytes."""

    table: DataFrame
    schema: StructType
    n_rows: int
    n_bytes: int

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        scratch: ScratchSpace,
        block_bytes: int = BLOCK_BYTES,
        *,
        in_parts: bool = False,
    ) -> BlockStore:
        """Write documents as blocks. Requires `doc_id` and `text`; other columns are preserved.

        If `in_parts` is set, the table is partitioned by `part` so that each partition can be read
        and released independently.
        """
        schema = "block long, doc_ids array<long>, n_bytes long, content binary"
        blocks_df = tasks.map_partitions(
            documents, partial(_serialize_blocks, block_bytes), schema
        )
        if in_parts:
            table = scratch.table(
                blocks_df.withColumn("part", get_part_id("block")), split_by="part"
            )
        else:
            table = scratch.table(blocks_df)
        n_rows, n_bytes = table.agg(F.sum(F.size("doc_ids")), F.sum("n_bytes")).first()
        return cls(table, documents.schema, n_rows or 0, n_bytes or 0)

    def shards(self, bytes_per_shard: int) -> int:
        """Return the shard count for a target text size per shard, with at least one per core."""
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil(self.n_bytes / bytes_per_shard))

    def where(self, condition: Column) -> BlockStore:
        """Filter the blocks. `n_rows` and `n_bytes` keep their unfiltered values."""
        return replace(self, table=self.table.where(condition))

    def doc_ids(self) -> DataFrame:
        """Return the mapping from `row` to `doc_id`."""
        exploded_df = self.table.select(
            "block", F.posexplode("doc_ids").alias("place", "doc_id")
        )
        row_id = F.shiftleft("block", _ROW_BITS) + F.col("place")
        return exploded_df.select(row_id.alias("row"), "doc_id")

    def map(
        self, func: Callable[[Block], tasks.Columns], schema: tasks.Schema
    ) -> DataFrame:
        """Apply a function to each block."""
        return tasks.map_partitions(
            self.table.select("block", "content"),
            lambda batches: (
                func(block) for batch in batches for block in _deserialize_blocks(batch)
            ),
            schema,
        )

    def map_with(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], tasks.Columns],
        schema: tasks.Schema,
    ) -> DataFrame:
        """Cogroup the blocks with `messages_df` on `block` and apply a function to each group."""
        return tasks.map_cogroups(
            self.table.select("block", "content"),
            messages_df,
            "block",
            lambda serialized, messages: func(
                next(_deserialize_blocks(serialized)), messages
            ),
            schema,
        )

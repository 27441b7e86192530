"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces when attention stays within each piece. Pieces are placed longest
first. Among the sequences where it fits in all three dimensions, each piece is assigned to the one
that minimizes the weighted norm of the remaining capacity.

Pieces are hash-partitioned into bounded pools that are packed independently. Every pool has the
same length distribution, so this wastes about one partially filled sequence per pool.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_list_array,
)
from limitwatch.llm.tables import (
    select_id_and_text,
    read_corpus_table,
    resolve_tokenizer_path,
)
from limitwatch.llm.word_memo import (
    RaggedArray,
    WordCache,
    decode_words,
    load_word_tokenizer,
    split_words_with_whitespace,
)
from limitwatch.runtime import ScratchSpace, materialize_to_parquet

TOKENIZER = "word_bpe_49k.json"
PIECES_PER_POOL = 8192
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the weight given to the unused fraction of each.

    `documents` and `attention` default to the maximum that `tokens` allows: all single-token
    pieces and one full-length piece, respectively. The defaults affect which sequence is chosen
    but never force a new one.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self):
        if self.limits().min() < 1:
            raise ValueError("every capacity must be at least 1")

    def limits(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_documents, max_attention], np.float64)


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's assigned sequence ID and its offset within that sequence.

    A piece whose attention cost alone exceeds the capacity is placed in its own sequence.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    costs = np.minimum(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]), limits
    )
    free_capacity = np.empty((3, len(lengths)))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece in np.argsort(-lengths, kind="stable"):
        residual = free_capacity[:, :n_sequences] - costs[piece, :, None]
        candidates = np.flatnonzero((residual >= 0).all(axis=0))
        if len(candidates):
            sequence_id = candidates[np.argmin(weights @ residual[:, candidates] ** 2)]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
            free_capacity[:, sequence_id] = limits
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            capacity.tokens - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= costs[piece]
    return sequence_ids, offsets


class _DocumentSplitter:
    """Tokenizes documents, appends `end_id` to each, and splits those that exceed `max_length`."""

    def __init__(
        self, tokenizer_file: str, end_id: int, max_length: int, with_ids: bool
    ):
        self._tokenizer = load_word_tokenizer(tokenizer_file)
        self._memo = WordCache(self._encode_words)
        self._end_id = end_id
        self._max_length = max_length
        self._with_ids = with_ids

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        encoding = self._tokenizer.encode(
            decode_words(words), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids), lengths_to_offsets(lengths)

    def cut(self, batch: pa.RecordBatch) -> tasks.Columns:
        words, doc_word_offsets = split_words_with_whitespace(batch["text"])
        token_ids, word_token_offsets = self._memo(words)
        token_ids = np.insert(
            token_ids, word_token_offsets[doc_word_offsets[1:]], self._end_id
        )
        doc_lengths = np.diff(word_token_offsets[doc_word_offsets]) + 1
        doc_piece_offsets = lengths_to_offsets(-(-doc_lengths // self._max_length))
        doc_indices = offsets_to_segment_ids(doc_piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
        starts = piece_indices * self._max_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, self._max_length)
        offsets = lengths_to_offsets(lengths)
        checksums = [
            zlib.crc32(piece)
            for piece in np.split(token_ids.astype("<u4"), offsets[1:-1])
        ]
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            lengths,
            checksums,
        ]
        return (
            [*columns, to_list_array(token_ids, offsets)] if self._with_ids else columns
        )


def _pack_pool(capacity: SequenceCapacity, pool: pa.Table) -> tasks.Columns:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]
    )
    sequence_ids, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
    base_id = pool["pool"][0].as_py() << 32
    return *pool.drop_columns(["row", "pool"]).columns, base_id + sequence_ids, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    with_ids: bool = False,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. Each
    row also has `doc_id`, `piece` (index), `start` (offset in the document), `length` and
    `ids_crc32`. `with_ids` adds the token `ids`, which `assemble_sequences` requires.

    Null or empty text produces only the end token. Every input row is packed, even if its ID is
    null or duplicated; ties in piece length are broken by ID. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    splitter = spark.sparkContext.broadcast(
        _DocumentSplitter(tokenizer_file, end_id, capacity.tokens, with_ids)
    )
    texts_df = select_id_and_text(tasks.repartition_small_input(documents))
    pieces_df = tasks.map_text_batches(
        texts_df, lambda batch: splitter.value.cut(batch), schema
    )
    with ScratchSpace(spark, "packing") as scratch:
        pieces_df = scratch.table(
            pieces_df.withColumn("row", F.monotonically_increasing_id())
        )
        n_pools = max(1, math.ceil(pieces_df.count() / pieces_per_pool))
        pooled_df = pieces_df.withColumn(
            "pool", F.pmod(F.xxhash64("row"), F.lit(n_pools))
        )
        output_schema = f"{schema}, sequence_id long, offset long"
        return materialize_to_parquet(
            tasks.map_groups(
                pooled_df, "pool", partial(_pack_pool, capacity), output_schema
            )
        )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into rows of `sequence_id`, `ids`, `doc_ids` and `lengths`.

    The input must include the token `ids` column.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def run_best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TOKENIZER,
    max_tokens: int = SequenceCapacity.tokens,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, splitting only long ones."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents,
        resolve_tokenizer_path(tokenizer),
        SequenceCapacity(tokens=max_tokens),
    )

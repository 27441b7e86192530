"""Test that packing places each token once, respects all three capacities and is space-efficient."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from limitwatch.llm import packing
from limitwatch.llm.packing import SequenceCapacity, pack_best_fit
from limitwatch.llm.tables import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows

TOKENIZER = resolve_tokenizer_path(packing.TOKENIZER)


def assert_contiguous_packing(chunks: list, max_tokens: int) -> None:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= max_tokens
        )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, random_text(rng, 10_000, "fr")),
    ]
    rows += [(10 + i, random_text(rng, rng.randrange(30)).upper()) for i in range(200)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            chunk_tokens = tuple(ids[start : start + 64])
            checksum = zlib.crc32(np.array(chunk_tokens, "<u4"))
            expected.append(
                (doc_id, chunk_index, start, len(chunk_tokens), checksum, chunk_tokens)
            )

    packed_df = packing.pack_documents(
        documents(spark, rows),
        TOKENIZER,
        SequenceCapacity(tokens=64),
        with_ids=True,
        pieces_per_pool=200,
    )
    chunks = packed_df.collect()
    assert_same_rows([(*chunk[:5], tuple(chunk.ids)) for chunk in chunks], expected)
    assert_contiguous_packing(chunks, 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id][c.offset : c.offset + c.length] == c.ids
        for c in chunks
    )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    chunks = packing.run_best_fit_packing(spark, sample_dir).collect()
    assert_contiguous_packing(chunks, 2048)
    lower_bound = math.ceil(sum(chunk.length for chunk in chunks) / 2048)
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.01 * lower_bound


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER).isEmpty()


def test_respects_all_capacity_limits():
    lengths = np.random.default_rng(0).integers(1, 50, 1000)
    sequence_ids, _ = pack_best_fit(
        lengths, SequenceCapacity(100, 4, 2500, weights=(1, 1, 1))
    )
    for cost, limit in ((lengths, 100), (None, 4), (lengths**2, 2500)):
        assert np.bincount(sequence_ids, cost).max() <= limit


def test_weights_determine_best_fit():
    lengths = np.array([70, 45, 45, 5])
    assert pack_best_fit(lengths, SequenceCapacity(100, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(100, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_chunk_exceeding_attention_capacity_gets_own_sequence():
    assert pack_best_fit(np.array([1, 50, 1]), SequenceCapacity(100, attention=100))[
        0
    ].tolist() == [1, 0, 1]


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceCapacity(documents=0)

"""Test that repeated passages are kept only in their first document and other text is unchanged."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from limitwatch.llm import substring_dedup
from limitwatch.llm.arrays import mix64, lengths_to_offsets
from limitwatch.llm.compact_windows import (
    find_compact_windows,
    compute_signature_intervals,
)
from limitwatch.llm.substring_dedup import PassageDedupOptions, find_repeated_passages
from limitwatch.runtime import ScratchSpace
from tests.llm.support import EDGE_CASE_ROWS, documents, split, random_words
from tests.support import assert_same_rows

SEQUENCES = st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4)


def flatten_sequences(
    sequences: list[list[int]], width: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    offsets = lengths_to_offsets(np.array([*map(len, sequences)]))
    starts = [
        i for first, stop in pairwise(offsets) for i in range(first, stop - width + 1)
    ]
    return np.array(sum(sequences, []), np.uint32), offsets, starts


@settings(deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 8))
def test_each_passage_is_covered_only_by_its_min_hash_window(sequences, width):
    hashes, offsets, starts = flatten_sequences(sequences, width)
    windows = list(zip(*find_compact_windows(hashes, offsets, width)))
    for start in starts:
        centers = [
            c
            for left, c, right in windows
            if left <= start <= c < start + width <= right
        ]
        assert centers == [start + hashes[start : start + width].argmin()]


@settings(deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 8))
def test_signatures_match_iff_all_min_hashes_match(sequences, width):
    tokens, offsets, starts = flatten_sequences(sequences, width)
    seeds = mix64(np.arange(2, dtype=np.uint64))
    intervals = zip(*compute_signature_intervals(tokens, offsets, width, seeds))
    actual = [
        (i, sig) for sig, _, first, last in intervals for i in range(first, last + 1)
    ]
    assert [i for i, _ in actual] == starts
    hashes = mix64(tokens ^ seeds[:, None]).astype(np.uint32)
    pairs = {(sig, tuple(hashes[:, i : i + width].min(axis=1))) for i, sig in actual}
    assert (
        len(pairs) == len({sig for sig, _ in pairs}) == len({mins for _, mins in pairs})
    )


class CorpusBuilder:
    """Builds documents containing given passages and tracks the expected deduplicated text."""

    def __init__(self):
        self.rng = random.Random(0)
        self.rows = []
        self.remaining = []

    def add(self, passage: list[str], *, is_cut: bool) -> int:
        doc_id = len(self.rows)
        prefix = " ".join([*random_words(self.rng, 40), f"before{doc_id}"])
        suffix = " ".join([f"after{doc_id}", *random_words(self.rng, 40)])
        self.rows.append((doc_id, f"{prefix}\n{' '.join(passage)}\t {suffix}"))
        self.remaining.append(
            (doc_id, f"{prefix}\n{suffix}") if is_cut else self.rows[-1]
        )
        return doc_id


def test_removes_repeated_passages_from_corpus_with_edge_cases(spark):
    builder = CorpusBuilder()
    rng = builder.rng
    frequent, shortest, too_short, long = (
        random_words(rng, size) for size in (70, 50, 49, 20_000)
    )
    source_id = builder.add(frequent, is_cut=False)
    duplicate_id, *_ = (builder.add(frequent, is_cut=True) for _ in range(40))
    builder.add([word.upper() for word in frequent], is_cut=True)
    builder.add([*frequent[:35], "changed", *frequent[36:]], is_cut=True)
    for passage in (shortest, too_short, long, ["la"] * 3000):
        builder.add(passage, is_cut=False)
        builder.add(passage, is_cut=passage != too_short)
    builder.add(["la"] * 50_000, is_cut=True)
    builder.add(random_words(rng, 60) * 3, is_cut=False)
    repeated_row = (500, " ".join(random_words(rng, 60)))
    rows = [
        *builder.rows,
        *EDGE_CASE_ROWS,
        repeated_row,
        repeated_row,
        (None, repeated_row[1]),
    ]

    actual = find_repeated_passages(
        documents(spark, rng.sample(rows, len(rows)))
    ).collect()
    expected = [
        *builder.remaining,
        *EDGE_CASE_ROWS,
        repeated_row,
        (500, ""),
        (None, ""),
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(
        row.n_words - row.removed_words == len(split(row.text)) for row in actual
    )
    assert [row.spans for row in actual if row.doc_id == duplicate_id] == [
        [(41, 70, source_id)]
    ]


def test_finds_duplicates_when_earliest_documents_match_only_partially(spark):
    builder = CorpusBuilder()
    rng = builder.rng
    passages = [random_words(builder.rng, 50) for _ in range(12)]
    for passage in passages:
        for partial_match in (
            passage[:40] + random_words(rng, 30),
            random_words(rng, 30) + passage[10:],
        ):
            builder.add(partial_match, is_cut=False)
            builder.add(partial_match, is_cut=True)
        builder.add(passage, is_cut=False)
        builder.add(passage, is_cut=True)
    actual = find_repeated_passages(
        documents(spark, builder.rows), PassageDedupOptions(bands=1, hashes_per_band=1)
    )
    assert_same_rows(actual.select("doc_id", "text"), builder.remaining)


def test_finds_near_duplicates_after_many_partial_matches(spark):
    builder = CorpusBuilder()
    rng = builder.rng
    for passage in [random_words(rng, 60) for _ in range(8)]:
        for i in range(21):
            partial_match = (
                random_words(rng, 30) + passage[i : i + 40] + random_words(rng, 30)
            )
            builder.add(partial_match, is_cut=False)
            builder.add(partial_match, is_cut=True)
        builder.add(passage, is_cut=False)
        builder.add([*passage[:30], "changed", *passage[31:]], is_cut=True)
    actual = find_repeated_passages(documents(spark, builder.rows))
    assert_same_rows(actual.select("doc_id", "text"), builder.remaining)


def test_similarity_threshold_applies_to_entire_long_passage(spark):
    builder = CorpusBuilder()
    # Mid-passage edits as (total words, words deleted, words inserted, Jaccard similarity).
    edits = [
        (100, 2, 2, 90 / 102),
        (58, 2, 2, 48 / 60),
        (57, 2, 2, 47 / 59),
        (100, 6, 6, 86 / 106),
    ]
    edits += [(100, 7, 7, 85 / 107), (90, 0, 10, 82 / 100), (100, 10, 0, 82 / 100)]
    edits += [(90, 0, 13, 82 / 103)]
    for size, n_deleted, n_inserted, similarity in edits:
        passage = random_words(builder.rng, size)
        pos = (size - n_deleted) // 2
        builder.add(passage, is_cut=False)
        edited = (
            passage[:pos]
            + random_words(builder.rng, n_inserted, "de")
            + passage[pos + n_deleted :]
        )
        builder.add(edited, is_cut=similarity >= 0.8)
    actual = find_repeated_passages(documents(spark, builder.rows))
    assert_same_rows(actual.select("doc_id", "text"), builder.remaining)


def find_near_duplicate_word_indices(
    text: list[str], source_texts: list[list[str]]
) -> set[int]:
    """Return the word indices of all passages that nearly duplicate one in a source text.

    Passages match if they share their first and last shingles and have Jaccard similarity >= 0.8.
    """
    shingles, *sources = (
        [*zip(*(words[i:] for i in range(5)))] for words in (text, *source_texts)
    )
    indices = set()
    for source in sources:
        matches = [
            (i, j)
            for i, a in enumerate(shingles)
            for j, b in enumerate(source)
            if a == b
        ]
        for (first, src_first), (last, src_last) in combinations(matches, 2):
            if min(last - first, src_last - src_first) >= 45:
                left = set(shingles[first : last + 1])
                right = set(source[src_first : src_last + 1])
                if 5 * len(left & right) >= 4 * len(left | right):
                    indices.update(range(first, last + 5))
    return indices


def test_overlapping_excerpts_remove_all_exact_duplicates_without_false_positives(
    spark,
):
    rng = random.Random(0)
    source_words, texts = random_words(rng, 600), []
    for _ in range(40):
        starts = rng.sample(range(520), 3)
        texts.append(
            [word for i in starts for word in source_words[i : i + rng.randint(20, 80)]]
        )
    actual = find_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    seen: set[frozenset] = set()
    for text, row in zip(texts, actual.orderBy("doc_id").collect(), strict=True):
        shingles = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        windows = [frozenset(shingles[i : i + 46]) for i in range(len(text) - 49)]
        overlaps = [
            max((len(window & other) for other in seen), default=0)
            for window in windows
        ]
        exact, near = (
            {
                i + j
                for i, count in enumerate(overlaps)
                if count >= min_overlap
                for j in range(50)
            }
            for min_overlap in (46, 41)
        )
        removed = {
            span.first_word + j for span in row.spans for j in range(span.n_words)
        }
        assert (
            exact
            <= removed
            <= near | find_near_duplicate_word_indices(text, texts[: row.doc_id])
        )
        seen.update(windows)


def make_near_duplicates(count: int) -> list[tuple[int, str]]:
    """Generate copies of one passage, each with random words dropped after a shared prefix."""
    rng = random.Random(0)
    passage = random_words(rng, 240)
    suffixes = (
        [word for word in passage[70:] if rng.random() > 0.08] for _ in range(count)
    )
    return [
        (doc_id, " ".join(passage[:70] + suffix))
        for doc_id, suffix in enumerate(suffixes)
    ]


def test_large_near_duplicate_cluster_does_not_materialize_all_pairs(
    spark, monkeypatch
):
    original_table = ScratchSpace.table
    match_counts = []

    def table_spy(scratch, df, split_by=None):
        stored_df = original_table(scratch, df, split_by)
        if "source_id" in stored_df.columns:
            match_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    actual = find_repeated_passages(documents(spark, make_near_duplicates(150)))
    assert actual.where("removed_words >= 70").count() == 149
    assert 149 <= sum(match_counts) <= 5 * 150


def test_result_is_independent_of_tile_and_batch_size(spark, monkeypatch):
    docs_df = documents(spark, make_near_duplicates(60))
    expected = find_repeated_passages(docs_df).select("doc_id", "text").collect()
    monkeypatch.setattr(substring_dedup, "_SLICE_SHINGLES", 2000)
    monkeypatch.setattr(substring_dedup, "_MIN_WAVE_BYTES", 200_000)
    assert_same_rows(
        find_repeated_passages(docs_df).select("doc_id", "text"),
        [*map(tuple, expected)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_min_words_must_exceed_shingle_size():
    with pytest.raises(ValueError, match="longer than a shingle"):
        PassageDedupOptions(min_words=5)

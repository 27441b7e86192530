"""Test that near-duplicate clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from limitwatch.llm.blocks import BLOCK_BYTES, BlockStore, workspace
from limitwatch.llm.weighted_minhash import (
    NearDedupOptions,
    drop_near_duplicates,
    near_duplicates,
    compute_weighted_minhash,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_document_rows,
    by_seniority,
    naive_connected_components,
    documents,
    split,
    random_words,
)
from tests.support import assert_same_rows


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


def corpus() -> list[tuple]:
    """Build rows with a large cluster, a chain, pairs around the threshold and varied lengths."""
    rng = random.Random(0)
    template = random_words(rng, 150)
    long = random_words(rng, 20_000)
    chain = [random_words(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *chain,
        long,
        apply_random_edits(rng, long, 50),
        long[:9000],
        ["spam"] * 300,
        ["spam"] * 100,
    ]
    texts += [
        apply_random_edits(rng, template, rng.choice([1, 1, 1, 2, 4]))
        for _ in range(60)
    ]
    for n_edits in range(12):
        original = random_words(rng, 250)
        texts += [
            original,
            [word.upper() for word in apply_random_edits(rng, original, n_edits)],
            random_words(rng, 80),
        ]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts)), (9100, "One\tID")]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=by_seniority)
    texts = [split((text or "").lower()) for _, text in rows]
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in texts
    ]
    doc_freq = Counter(shingle for bag in bags for shingle in bag)
    shingle_weights = [
        {
            s: count * (1 - 0.5 * math.log(doc_freq[s], len(rows) + 1))
            for s, count in bag.items()
        }
        for bag in bags
    ]
    totals = [sum(weights.values()) for weights in shingle_weights]
    edges = []
    for i, j in combinations(range(len(rows)), 2):
        left, right = shingle_weights[i], shingle_weights[j]
        intersection = sum(min(left[s], right[s]) for s in left.keys() & right.keys())
        if intersection / (totals[i] + totals[j] - intersection) >= 0.8:
            edges.append((i, j))
    roots = naive_connected_components(len(rows), edges)
    ids = [row[0] for row in rows]
    return [
        (ids[n], ids[root], roots.count(root), n == root)
        for n, root in enumerate(roots)
    ]


def test_clusters_match_brute_force_when_groups_span_multiple_tiles(spark):
    rows = corpus()
    expected = brute_force_clusters(rows)
    assert {13, 2, 1} <= {size for _, _, size, _ in expected} and max(
        r[2] for r in expected
    ) > 30
    actual = near_duplicates(
        documents(spark, rows), NearDedupOptions(shingles_per_slice=3000)
    )
    assert_same_rows(actual, expected)


def test_drop_near_duplicates_distinguishes_rows_with_same_id(spark):
    rng = random.Random(0)
    first, second, third = (" ".join(random_words(rng, 100)) for _ in range(3))
    expected = [
        (1, first),
        (2, second),
        (None, third),
        (3, None),
        (4, "漢字 und 😀\x00"),
    ]
    duplicates = [
        *expected,
        (2, f"{first} more"),
        (None, f"{second} more"),
        (None, first),
        (5, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        to_document_rows(expected),
    )


@pytest.mark.parametrize("n_elements", [3, 600])
def test_minhash_match_rate_approximates_weighted_jaccard(n_elements):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, n_elements, np.uint64)
    weights_a, weights_b = rng.uniform(0.1, 5, (2, n_elements))
    signature_b = compute_weighted_minhash(hashes[::-1], weights_b[::-1], 4000)
    matches = compute_weighted_minhash(hashes, weights_a, 4000) == signature_b
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.025)


def test_block_store_limits_row_group_size(spark):
    # Build synthetic text from hashes so that it compresses poorly.
    text_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id, ' ', n), 512)), ' ')"
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    with workspace(spark, "blocks") as scratch:
        [file] = BlockStore.store(df, scratch).table.inputFiles()
        metadata = pq.read_metadata(unquote(urlparse(file).path))
    sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert max(sizes) < 3 * BLOCK_BYTES and sum(sizes) > 6 * BLOCK_BYTES


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()

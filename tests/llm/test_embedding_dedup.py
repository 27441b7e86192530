"""Test embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from limitwatch.llm.embedding_dedup import find_near_duplicate_vectors
from limitwatch.llm.projection_forest import ForestOptions
from limitwatch.runtime import create_small_dataframe
from tests.llm.support import naive_connected_components, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDING_DIM = 32
# Limits low enough that the test vectors require distributed passes and tiling.
SMALL_TASK_FOREST = ForestOptions(
    leaf_size=32, vectors_per_task=200, vectors_per_slice=100
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def searched(spark):
    """Return the search results and the exact adjacency matrix for a synthetic dataset.

    The data is a dense cluster of 400 vectors, then pairs just above and just below the threshold.
    """
    rng = np.random.default_rng(0)
    above, below, centre = (
        l2_normalize(rng.normal(size=(count, EMBEDDING_DIM))) for count in (300, 100, 1)
    )
    cluster = rotate_to_cosine(rng, centre.repeat(300, axis=0), 0.98)
    pairs = [
        above,
        3 * rotate_to_cosine(rng, above, 0.9001),
        below,
        rotate_to_cosine(rng, below, 0.8999),
    ]
    vectors = np.concatenate([cluster, cluster[:1].repeat(100, axis=0), *pairs])
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), SMALL_TASK_FOREST
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return actual.orderBy("vec_id").toPandas(), adjacency


def test_counts_each_link_once_in_dense_cluster(searched):
    actual, adjacency = searched
    assert actual.n_links[:400].tolist() == adjacency[:400].sum(axis=1).tolist()
    assert set(actual.component_id[:400]) == {0}


def test_finds_pairs_at_threshold_without_false_positives(searched):
    actual, adjacency = searched
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links[400:].sum() >= 0.95 * adjacency[400:].sum()
    roots = np.array(
        naive_connected_components(len(actual), np.argwhere(np.triu(adjacency)))
    )
    assert (roots[actual.component_id] == roots).all()
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_finds_pairs_at_threshold_in_dense_cluster(spark):
    """A shared component makes up 75% of each vector's squared norm, so the mean cosine is 0.75."""
    rng = np.random.default_rng(0)
    residuals = l2_normalize(rng.normal(size=(1500, 4 * EMBEDDING_DIM)))
    residuals = np.concatenate(
        [residuals, rotate_to_cosine(rng, residuals, (0.9001 - 0.75) / 0.25)]
    )
    vectors = np.column_stack(
        [np.full(len(residuals), math.sqrt(0.75)), 0.5 * residuals]
    )
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), SMALL_TASK_FOREST
    )
    n_links = actual.orderBy("vec_id").toPandas().n_links
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (n_links <= expected).all()
    assert int(n_links.sum()) >= 0.99 * int(expected.sum())


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    chain = [(n, [math.cos(0.4 * n), math.sin(0.4 * n)]) for n in (1, 2, 3)]
    extremes = [(7, [-1e300, 0.0]), (8, [-1e-300, 0.0]), (9, [-1.0, 0.0, 0.0])]
    duplicates = [(5, [0.0, -1.0]), (5, [0.0, -1.0]), (None, [0.0, -2.0])]
    rows = [*enumerate(invalid, 100), *chain, *extremes, *duplicates]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(100, 112), 9]]
    expected += [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]
    expected += [(7, 1, 7, True), (8, 1, 7, False)]
    expected += [(5, 2, 5, True), (5, 2, 5, False), (None, 2, 5, False)]
    assert_same_rows(find_near_duplicate_vectors(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()

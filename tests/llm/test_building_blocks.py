"""Test the array and graph helpers against plain Python reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limitwatch.llm import arrays, parcels
from limitwatch.llm.components import connected_components, label_components
from limitwatch.llm.groups import with_group_aggregates
from limitwatch.llm.word_memo import WordCache, split_words_with_whitespace
from limitwatch.llm.words import hash_shingles, hash_words
from limitwatch.runtime import ScratchSpace, session_settings, create_small_dataframe
from tests.llm.support import naive_connected_components, split
from tests.support import assert_same_rows

TEXT_FRAGMENTS = ["a", "b", "é", "\x00", " ", "\n", "\u00a0", "eightlet", "x" * 63]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)
NUMBER = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 254, 255, 256, 2**48 - 1, 2**64 - 1]
)
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_hashes_match_items(hashes, items_per_text: list[list]) -> None:
    items = [item for text_items in items_per_text for item in text_items]
    assert np.diff(hashes.offsets).tolist() == [*map(len, items_per_text)]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    word_hashes = hash_words(pa.array(["not in the slice", *texts], pa.string())[1:])
    assert_hashes_match_items(word_hashes, [*map(split, texts)])
    shingles = [
        [tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
        for w in map(split, texts)
    ]
    assert_hashes_match_items(hash_shingles(word_hashes, 3), shingles)


def test_sorts_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 50, 1000).astype(
        np.uint64
    ) + np.uint64(2**63)
    assert (arrays.argsort_hashes(hashes) == np.argsort(hashes, kind="stable")).all()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBER, max_size=6), max_size=4))
def test_pack_unpack_round_trips_reordered_sequences(sequences):
    numbers = np.array(sum(sequences, []), np.uint64)
    offsets = arrays.lengths_to_offsets(np.array([*map(len, sequences)], np.int64))
    for codec in (parcels.KEYS, parcels.COUNTS):
        unpacked, bounds = codec.unpack(codec.pack(numbers, offsets)[::-1], np.uint64)
        assert [
            unpacked[start:stop].tolist() for start, stop in pairwise(bounds)
        ] == sequences[::-1]


def test_batch_bounds_respect_limits_except_for_oversized_sequence():
    offsets = arrays.lengths_to_offsets(np.array([4, 4, 4, 99, 0, 0, 0, 0, 1]))
    assert list(arrays.iter_batch_bounds(offsets, 10, 3)) == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 9),
    ]


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(arrays.to_bytes, max_bytes=500)
    rng = random.Random(0)
    for _ in range(30):
        text = " ".join(str(rng.randrange(100)) for _ in range(40))
        assert (
            bytes(
                cache(split_words_with_whitespace(pa.array([text]))[0])[0].tolist()
            ).decode()
            == text
        )


def make_mixed_graph() -> list[tuple[int, int]]:
    """Build an edge list with a long shuffled path, a star around a high-id node, and random edges."""
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    return [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(150, 200)),
        *random_edges,
    ]


def test_connected_components_within_task():
    edges = make_mixed_graph()
    assert label_components(
        400, *np.array(edges).T
    ).tolist() == naive_connected_components(400, edges)


def test_connected_components_across_tasks(spark):
    edges = make_mixed_graph()
    expected = [
        (node, root)
        for node, root in enumerate(naive_connected_components(400, edges))
        if node != root
    ]
    edges_df = create_small_dataframe(spark, edges, "a long, b long").repartition(3)
    with ScratchSpace(spark, "graph") as scratch:
        assert_same_rows(
            connected_components(edges_df, scratch, links_per_task=120), expected
        )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(8000).withColumn("key", (F.col("id") >= 0).cast("int"))
    with session_settings(spark, NO_COALESCE_CONF):
        totals = with_group_aggregates(
            df, "key", "id", low=(F.min, "id"), size=(F.sum, F.lit(1))
        )
        partition_counts = (
            totals.groupBy("low", "size", F.spark_partition_id()).count().collect()
        )
    assert {row[:2] for row in partition_counts} == {(0, 8000)}
    assert max(row["count"] for row in partition_counts) < 4500

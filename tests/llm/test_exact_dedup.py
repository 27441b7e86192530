"""Test exact deduplication against SQL and Python references at various Bloom filter sizes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from limitwatch.llm.bloom import DuplicateBloomFilter
from limitwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    run_exact_dedup,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_document_rows,
    by_seniority,
    documents,
    random_text,
)
from tests.support import assert_matches_sql, assert_same_rows

LONG_TEXT = random_text(random.Random(0), 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, f"text {doc_id % 70}") for doc_id in range(100)),
    *(
        (100 + n, f"a{sep}b")
        for n, sep in enumerate([" ", "\t\n ", "\x0b", "\u00a0", ""])
    ),
    (110, " a b"),
    (111, "A b"),
    (120, LONG_TEXT),
    (121, LONG_TEXT.replace(" ", "\n")),
    (122, LONG_TEXT + "."),
]


def get_duplicate_groups() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=by_seniority):
        normalised = re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")
        groups[hashlib.sha256(normalised.encode()).hexdigest()].append(row)
    return groups


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(run_exact_dedup(spark, sample_dir), run_exact_dedup, sample_dir)


def test_handles_edge_cases_with_sliced_bloom_filter(spark):
    expected = [
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in get_duplicate_groups().items()
        for rank, row in enumerate(group)
    ]
    assert_same_rows(
        exact_duplicates(documents(spark, ROWS), max_filter_bytes=100), expected
    )


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_dedup_keeps_first_row_per_group_with_all_columns(spark, max_filter_bytes):
    expected = to_document_rows([group[0] for group in get_duplicate_groups().values()])
    assert_same_rows(
        drop_exact_duplicates(documents(spark, ROWS), max_filter_bytes), expected
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    numbers = spark.range(50_500, numPartitions=5).select(
        (F.col("id") % 50_000).alias("n")
    )
    df = numbers.withColumn("digest", F.unhex(F.sha2(F.col("n").cast("string"), 256)))
    candidates = df.where(DuplicateBloomFilter(df, 50_500, 1 << 20).may_repeat())
    true_positives, false_positives = candidates.selectExpr(
        "count_if(n < 500)", "count_if(n >= 500)"
    ).first()
    assert true_positives == 1000 and false_positives < 0.02 * 50_000


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()

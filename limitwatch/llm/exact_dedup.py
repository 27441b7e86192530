"""Find exact duplicate documents, shuffling only the candidates flagged by a Bloom filter.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty. Each duplicate group keeps exactly one row, the one with the smallest `doc_id`
(nulls last), with ties broken arbitrarily.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.llm.bloom import CELLS_PER_ROW, DuplicateBloomFilter
from limitwatch.llm.groups import id_sort_key, with_group_aggregates
from limitwatch.llm.tables import (
    select_id_and_text,
    read_corpus_table,
    with_safe_column_names,
)
from limitwatch.runtime import ScratchSpace, resolve_output_dir

MAX_FILTER_BYTES = 128 << 20
# Matches any whitespace run except a single space, which is by far the most common and needs no change.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _normalized_text_digest() -> Column:
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), _WHITESPACE_PATTERN, " "
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")


def _group_duplicates(
    digests: DataFrame, bloom_filter: DuplicateBloomFilter
) -> DataFrame:
    unique_rows = digests.where(~bloom_filter.may_repeat()).withColumns(
        {"keeper": id_sort_key(), "group_size": F.lit(1).cast("long")}
    )
    candidates = with_group_aggregates(
        digests.where(bloom_filter.may_repeat()),
        "digest",
        "row",
        keeper=(F.min, id_sort_key()),
        group_size=(F.sum, F.lit(1)),
    )
    return unique_rows.unionByName(candidates).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    The texts are read once. If the Bloom filter would exceed `max_filter_bytes`, the digests are
    partitioned into slices that are processed sequentially, each with its own filter. Other
    columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    n_rows = documents.count()
    n_slices = max(1, math.ceil(n_rows * CELLS_PER_ROW / 8 / max_filter_bytes))
    digests = (
        select_id_and_text(documents)
        .select(
            "doc_id",
            _normalized_text_digest(),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("slice", F.pmod(F.xxhash64("digest"), F.lit(n_slices)))
    )
    output_dir = resolve_output_dir(spark, None, "exact_duplicates")
    with ScratchSpace(spark, "digests") as scratch:
        digests_dir = scratch.new_path()
        digests.write.partitionBy("slice").parquet(digests_dir)
        for slice_id in range(n_slices):
            slice_df = (
                spark.read.schema(digests.schema)
                .parquet(digests_dir)
                .where(F.col("slice") == slice_id)
            )
            bloom_filter = DuplicateBloomFilter(
                slice_df, n_rows // n_slices, max_filter_bytes
            )
            _group_duplicates(slice_df, bloom_filter).write.mode("append").parquet(
                output_dir
            )
            bloom_filter.release()
    return spark.read.parquet(output_dir)


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the deduplicated rows unchanged, preserving all columns regardless of their names.

    Rows that the Bloom filter identifies as unique skip the shuffle. Each task reduces the rest to
    one row per digest before the shuffle, so a large duplicate group costs one row per task.
    """
    hashed = with_safe_column_names(documents).select("*", _normalized_text_digest())
    bloom_filter = DuplicateBloomFilter(hashed, documents.count(), max_filter_bytes)
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    candidates = hashed.where(bloom_filter.may_repeat()).withColumn(
        "place", F.row_number().over(digest_window)
    )
    deduplicated = hashed.where(~bloom_filter.may_repeat()).union(
        candidates.where("place = 1").drop("place")
    )
    return deduplicated.drop("digest").toDF(*documents.columns)


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group size and which document in the group is kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))

"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `embeddings` or `pages` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_input_version(table: DataFrame) -> str:
    """Return a fingerprint that changes when a file in the table is added, removed or rewritten."""
    metadata = table.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        *(metadata[f"file_{name}"] for name in ("path", "size", "modification_time"))
    )
    return str(
        table.select(file_hash.alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )


def resolve_tokenizer_path(name: str) -> str:
    """Resolve `name` against `$TOKENIZER_DIR`. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` is in the fold held out from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def with_safe_column_names(documents: DataFrame) -> DataFrame:
    """Rename all columns except `doc_id` and `text` to avoid collisions with internal columns.

    Restore the original names with `toDF(*documents.columns)`.
    """
    names = [name.lower() for name in documents.columns]
    return documents.toDF(
        *(
            name if name in ("doc_id", "text") else f"other_{i}"
            for i, name in enumerate(names)
        )
    )

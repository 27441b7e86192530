"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema. See the underlying functions in `limitwatch.llm` for how
nulls, ties and duplicate rows are handled. Empty input produces empty output, and extra columns are
passed through.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.llm import (
    exact_dedup,
    language_id,
    packing,
    substring_dedup,
    weighted_minhash,
)
from limitwatch.llm.tables import (
    get_input_version,
    read_corpus_table,
    resolve_tokenizer_path,
)
from limitwatch.runtime import ScratchSpace, resolve_output_dir
from limitwatch.sources.store import StoredTable


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the corpus and drop documents that clearly match no language."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the first occurrence."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return weighted_minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages from all but their first document and recompute `n_chars`."""
    return substring_dedup.remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document, whole or in chunks, into training sequences."""
    return packing.pack_documents(docs, resolve_tokenizer_path(packing.TOKENIZER))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet.

    Given the same `out_dir`, an interrupted run resumes after its last completed stage, or restarts
    if the `documents` files have changed. Without `out_dir`, each intermediate output is retained
    only until the next stage has been written.
    """
    base_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as previous_stack:
        for name, stage in STAGES:
            with ExitStack() as current_stack:
                if out_dir or name == STAGES[-1][0]:
                    path = f"{base_dir}/{name}"
                else:
                    path = current_stack.enter_context(
                        ScratchSpace(spark, name)
                    ).new_path()
                table, input_version = StoredTable(spark, path), get_input_version(docs)
                if table.progress.get("source") != input_version:
                    with ScratchSpace(spark, name) as scratch, scratch.enclosing():
                        table.replace(stage(spark, docs, sf_dir), source=input_version)
                docs = table.read()
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
    return docs

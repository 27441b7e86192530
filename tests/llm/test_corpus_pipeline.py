"""Test that each pipeline stage removes only the content it targets."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from limitwatch import runtime
from limitwatch.runtime import ScratchSpace, shared_folder, create_small_dataframe
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.store import StoredTable
from tests.llm.support import SYLLABLES, random_text, with_conflicting_columns
from tests.support import assert_same_rows, stopped_at_commit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
CLEAN_DOCS = [
    (n, random_text(RNG, 200, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]
CLEAN_DOCS += [
    (None, random_text(RNG, 100), None),
    (50, random_text(RNG, 20_000), "en"),
    (50, random_text(RNG, 80), "en"),
]
NON_ALPHABETIC_DOCS = [(100, None, "en"), (101, "", None), (102, "1 2 3", "fr")]
EXACT_DUPLICATES = [
    CLEAN_DOCS[1],
    (110, CLEAN_DOCS[2][1].replace(" ", "\n"), "fr"),
    (None, CLEAN_DOCS[3][1], "es"),
]
NEAR_DUPLICATES = [(120, f"{CLEAN_DOCS[4][1]} and more", "en")]
OWN_PART = random_text(RNG, 100) + " says "
QUOTE = " ".join(CLEAN_DOCS[8][1].split()[50:120])
SUBSTRING_DUPLICATES = [(130, OWN_PART + QUOTE, "en"), (131, QUOTE, "en")]
EXPECTED_BY_STAGE = {
    "language_id": CLEAN_DOCS
    + EXACT_DUPLICATES
    + NEAR_DUPLICATES
    + SUBSTRING_DUPLICATES,
    "exact_dedup": CLEAN_DOCS + NEAR_DUPLICATES + SUBSTRING_DUPLICATES,
    "near_dedup": CLEAN_DOCS + SUBSTRING_DUPLICATES,
    "substring_dedup": [*CLEAN_DOCS, (130, OWN_PART, "en")],
}


def table(spark, rows):
    full_rows = [(*row, None, None if row[1] is None else len(row[1])) for row in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the directory of a pipeline run that was interrupted once and then resumed."""
    folder = tmp_path_factory.mktemp("corpus")
    table(spark, EXPECTED_BY_STAGE["language_id"] + NON_ALPHABETIC_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    with stopped_at_commit("exact_dedup", 1):
        corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return folder


@pytest.mark.parametrize("stage", EXPECTED_BY_STAGE)
def test_stage_output_matches_expected(spark, folder, stage):
    actual = StoredTable(spark, f"{folder}/out/{stage}").read()
    expected = table(spark, EXPECTED_BY_STAGE[stage])
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_rerun_returns_packed_documents_and_skips_completed_stages(spark, folder):
    packed = corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    first_pieces = packed.where(F.col("piece") == 0).select("doc_id")
    assert_same_rows(
        first_pieces, [row[:1] for row in EXPECTED_BY_STAGE["substring_dedup"]]
    )
    assert len(list(folder.glob("out/*/commits/*.json"))) == len(corpus_pipeline.STAGES)


def test_substring_dedup_does_not_materialize_all_document_pairs(spark, monkeypatch):
    original_table = ScratchSpace.table
    match_counts = []

    def spy_table(scratch, rows, split_by=None):
        stored_df = original_table(scratch, rows, split_by)
        if "source_id" in stored_df.columns:
            match_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "table", spy_table)
    # Synthetic variants of one passage, each with random words dropped after the first 70.
    rng = random.Random(0)
    texts = (
        [f"w{i}" for i in range(240) if i < 70 or rng.random() > 0.08]
        for _ in range(150)
    )
    docs = create_small_dataframe(
        spark, enumerate(map(" ".join, texts)), "doc_id long, text string"
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert deduped_df.where(F.col("text").contains("w0 w1 ")).count() == 1
    assert 149 <= sum(match_counts) <= 5 * 150


def test_near_dedup_leaves_no_text_copies_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "shared_folder", lambda spark: str(tmp_path))
    deduped_df = corpus_pipeline.drop_near_copies(
        spark, table(spark, EXPECTED_BY_STAGE["exact_dedup"]), ""
    )
    assert_same_rows(deduped_df, table(spark, EXPECTED_BY_STAGE["near_dedup"]))
    bytes_on_disk = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert (
        0
        < bytes_on_disk
        < sum(len(text) for _, text, _ in EXPECTED_BY_STAGE["near_dedup"]) / 20
    )


def test_run_without_output_dir_deletes_consumed_stage_outputs(
    spark, folder, monkeypatch
):
    input_files = []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(HadoopPath(spark, docs.inputFiles()[0]))
        assert not any(file.exists() for file in input_files[1:-1])
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, passthrough_stage) for name in EXPECTED_BY_STAGE],
    )
    actual = corpus_pipeline.run(spark, str(folder))
    assert_same_rows(
        actual, table(spark, EXPECTED_BY_STAGE["language_id"] + NON_ALPHABETIC_DOCS)
    )
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_empty_input_returns_no_rows_and_cleans_up_scratch_space(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_root = HadoopPath(spark, shared_folder(spark)) / "limitwatch"
    entries_before = scratch_root.names()
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert scratch_root.names() == entries_before

"""Test that the sharded Katz model matches an in-memory reference and is normalized."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pytest

from limitwatch.llm import katz_model, tasks
from limitwatch.llm.katz_model import KatzModel, score_documents
from limitwatch.llm.lm_scoring import BASE_SCORES_SQL, run_lm_scoring, train_katz_model
from limitwatch.runtime import ScratchSpace
from tests.llm.support import EDGE_CASE_ROWS, documents, split
from tests.support import assert_same_rows

START, END = ("start",), ("end",)
VOCABULARY = [f"w{rank}" for rank in range(1, 400)]


def zipf_text(rng: random.Random, n_words: int) -> str:
    weights = [rank**-1.3 for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(rng.choices(VOCABULARY, weights, k=n_words))


TRAINING_ROWS = [(n, zipf_text(random.Random(n), n % 60)) for n in range(200)]
TRAINING_ROWS += [*EDGE_CASE_ROWS, *[(300, "Always THE same É")] * 9]


def tokens(text: str | None) -> list:
    return [START, START, *(word.encode().lower() for word in split(text)), END]


class ReferenceKatzModel:
    """In-memory trigram model that implements the Katz backoff formulas directly."""

    def __init__(self, texts, min_count: int = 2):
        self.counts = Counter(
            tuple(sequence[end - order : end])
            for sequence in map(tokens, texts)
            for end in range(3, len(sequence) + 1)
            for order in (1, 2, 3)
        )
        self.spectrum = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.totals = Counter()
        self.kept = defaultdict(dict)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            if len(ngram) < 3 or count >= min_count:
                self.kept[ngram[:-1]][ngram[-1]] = self.discounted(len(ngram), count)
        self.backoff = cache(self._backoff)

    def discounted(self, order: int, count: int) -> float:
        n = [self.spectrum[order, c] for c in range(7)]
        if count <= 5:
            discount = (
                (count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]
            ) / (1 - 6 * n[6] / n[1])
            if 0 < discount < 1:
                return min(discount * count, count - 0.01)
        return count - 0.01

    def _backoff(self, context: tuple) -> float:
        seen = self.kept[context]
        leftover_mass = 1 - sum(seen.values()) / self.totals[context] if seen else 1
        if not context:
            return leftover_mass
        return leftover_mass / (
            1 - sum(self.probability(context[1:], word) for word in seen)
        )

    def probability(self, context: tuple, word) -> float:
        if word in self.kept[context]:
            return self.kept[context][word] / self.totals[context]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        sequence = tokens(text)
        ngrams = zip(sequence, sequence[1:], sequence[2:])
        return sum(
            math.log10(self.probability(ngram[:2], ngram[2])) for ngram in ngrams
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> KatzModel:
    model_dir = str(tmp_path_factory.mktemp("katz model"))
    train_katz_model(documents(spark, TRAINING_ROWS), model_dir, wave_bytes=15_000)
    return KatzModel.load(spark, model_dir)


def test_scores_match_reference_model(spark, model):
    rng = random.Random(-1)
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS])
    rows = [
        *TRAINING_ROWS,
        (400, zipf_text(rng, 30_000)),
        (401, "always the unheard-of é"),
    ]
    actual = score_documents(
        documents(spark, rows), model, wave_bytes=100_000
    ).collect()
    expected = sorted(
        (str(doc_id), len(split(t)) + 1, reference.score(t)) for doc_id, t in rows
    )
    scores = sorted((str(row.doc_id), row.n_tokens, row.score) for row in actual)
    assert [row[:2] for row in scores] == [row[:2] for row in expected]
    assert [row[2] for row in scores] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )
    assert any(discount < 1 for discount in model.discounts[1])


def test_backoff_sums_use_less_disk_than_context_hashes(spark, tmp_path, monkeypatch):
    original_table = ScratchSpace.table
    file_sizes = []

    def table_spy(scratch, df, split_by=None):
        stored_df = original_table(scratch, df, split_by)
        if "taken" in stored_df.columns:
            files = (
                Path(unquote(urlparse(uri).path)) for uri in stored_df.inputFiles()
            )
            file_sizes.extend(file.stat().st_size for file in files)
        return stored_df

    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    texts = [[f"w{doc_id}x{i}" for i in range(1000)] for doc_id in range(100)]
    contexts = {bigram for text in texts for bigram in zip(text, text[1:])}
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    train_katz_model(docs_df, str(tmp_path), min_count=1)
    assert 0 < sum(file_sizes) < 8 * len(contexts)


def test_batched_scoring_reads_highest_order_ngrams_once(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, TRAINING_ROWS)
    unpruned = train_katz_model(docs_df, str(tmp_path), min_count=1)
    original_map_cogroups = tasks.map_cogroups
    reads_per_shard = Counter()

    def map_cogroups_spy(left, *args):
        if "entries" in left.columns:
            reads_per_shard.update(row.shard for row in left.select("shard").collect())
        return original_map_cogroups(left, *args)

    monkeypatch.setattr(tasks, "map_cogroups", map_cogroups_spy)
    actual = score_documents(docs_df, unpruned, wave_bytes=8000).collect()
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], min_count=1)
    expected = sorted(reference.score(text) for _, text in TRAINING_ROWS)
    assert sorted(row.score for row in actual) == pytest.approx(expected, rel=1e-9)
    assert set(reads_per_shard.values()) == {1, 2}


def test_min_count_one_keeps_singleton_trigrams(spark, tmp_path):
    unpruned = train_katz_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), min_count=1
    )
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], min_count=1)
    rows = [*TRAINING_ROWS[:50], (400, zipf_text(random.Random(-1), 500))]
    actual = dict(
        score_documents(documents(spark, rows), unpruned)
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in rows}, rel=1e-9
    )


def test_corpus_scoring_uses_singleton_trigrams(spark, tmp_path):
    corpus = TRAINING_ROWS[:200]
    docs_df = documents(spark, corpus).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    train_texts = [
        text for doc_id, text in corpus if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    reference = ReferenceKatzModel(train_texts, min_count=1)
    actual = dict(
        run_lm_scoring(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in corpus}, rel=1e-9
    )


def test_only_held_out_documents_query_saved_model(spark, tmp_path, monkeypatch):
    corpus = [*TRAINING_ROWS, *((doc_id, None) for doc_id in range(20))]
    docs_df = documents(spark, corpus).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    original_counts = katz_model._counts
    lookup_row_counts = []

    def counts_spy(blocks, *args):
        lookup_row_counts.append(blocks.n_rows)
        return original_counts(blocks, *args)

    monkeypatch.setattr(katz_model, "_counts", counts_spy)
    actual = run_lm_scoring(spark, str(tmp_path), str(tmp_path / "out"))
    assert 0 < sum(lookup_row_counts) == actual.where("held_out").count()
    (model_dir,) = (tmp_path / "out").iterdir()
    expected = score_documents(docs_df, KatzModel.load(spark, str(model_dir)))
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (2, 1), (4, 1), (4, 2)])
def test_training_scores_match_saved_model_scores(spark, tmp_path, order, min_count):
    docs_df = documents(spark, TRAINING_ROWS)
    scores_dir = str(tmp_path / "scores")
    trained_model = train_katz_model(
        docs_df,
        str(tmp_path / "model"),
        order,
        min_count,
        wave_bytes=15_000,
        scores_folder=scores_dir,
    )
    assert_same_rows(
        spark.read.parquet(scores_dir), score_documents(docs_df, trained_model)
    )


@pytest.mark.parametrize("held_out", [[], [False], [True]])
def test_handles_empty_training_or_held_out_split(spark, tmp_path, held_out):
    ids = {zlib.crc32(str(doc_id).encode()) % 7 == 2: doc_id for doc_id in range(50)}
    docs_df = documents(spark, [(ids[flag], "a b") for flag in held_out]).select(
        "doc_id", "text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = run_lm_scoring(spark, str(tmp_path)).select(
        "held_out", "n_tokens", "n_known"
    )
    assert_same_rows(actual, [(flag, 3, 0 if flag else 3) for flag in held_out])


def test_small_input_queries_large_model_one_shard_range_at_a_time(
    spark, model, monkeypatch
):
    original_map_cogroups = tasks.map_cogroups
    reads = []

    def map_cogroups_spy(left, *args):
        if left.columns == ["shard", "entries"]:
            reads.append(left.count())
        return original_map_cogroups(left, *args)

    monkeypatch.setattr(tasks, "map_cogroups", map_cogroups_spy)
    score_documents(
        documents(spark, TRAINING_ROWS[:5]), model, wave_bytes=model.text_bytes // 2
    )
    assert (
        len(reads) == 2
        and max(reads) < sum(reads) <= model.order * model.shards_per_level
    )


def test_conditional_probabilities_sum_to_one(spark, model):
    vocab = {
        word.encode().lower().decode()
        for _, text in TRAINING_ROWS
        for word in split(text)
    }
    contexts = [
        "",
        "w1",
        "w1 w1",
        "w2 w7",
        "w300 w1",
        "unheard of",
        "always the",
        "the same",
    ]
    next_words = [*vocab, "unknown", ""]
    rows = [
        (n, f"{text} {word}") for n, text in enumerate(contexts) for word in next_words
    ]
    totals = Counter()
    for row in score_documents(documents(spark, rows), model, per_token=True).collect():
        totals[row.doc_id] += 10 ** row.token_scores[len(split(contexts[row.doc_id]))]
    assert list(totals.values()) == pytest.approx([1] * len(contexts), abs=1e-12)


def test_sample_corpus_base_scores_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(BASE_SCORES_SQL).fetchall())
    actual = sorted(run_lm_scoring(spark, sample_dir).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_model_treats_all_tokens_as_unknown(spark, tmp_path):
    empty_model = train_katz_model(documents(spark, []), str(tmp_path))
    assert score_documents(documents(spark, [(1, "a b")]), empty_model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_documents(documents(spark, []), empty_model).isEmpty()
    with pytest.raises(FileExistsError):
        train_katz_model(documents(spark, []), str(tmp_path))

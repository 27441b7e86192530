"""Test language identification on held-out texts and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from limitwatch.llm import language_id
from limitwatch.llm.tables import read_corpus_table
from limitwatch.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_document_rows,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def train(spark, rows, **options):
    training_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    return language_id.train_language_model(training_df, **options)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [
        ("xa xo xu xaxo", "xx"),
        (None, "en"),
        ("123", "fr"),
        ("unlabelled", None),
        rows[0],
    ]
    return train(spark, rows, rows_per_class=20)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    corpus = read_corpus_table(spark, sample_dir, "documents")
    labels = dict(corpus.select("doc_id", "lang").collect())
    rows = language_id.run_language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_trains_pairwise_classifiers_between_and_within_families(model):
    germanic = ("de", "en")
    romance = ("es", "fr")
    singleton = ("xx",)
    family_pairs = {(germanic, romance), (germanic, singleton), (romance, singleton)}
    assert model.weights.keys() == family_pairs | {
        (("de",), ("en",)),
        (("es",), ("fr",)),
    }


def test_prediction_uses_full_text(model):
    rng = random.Random(1)
    texts = [random_text(rng, 30, language) for language in SYLLABLES]
    texts.append(f"{random_text(rng, 5_000, 'fr')} {random_text(rng, 100_000, 'de')}")
    assert model.predict(pa.array(texts))[0].tolist() == [*SYLLABLES, "de"]


def test_only_non_alphabetic_texts_are_undetermined(spark, model):
    actual = language_id.identify_languages(
        documents(spark, EDGE_CASE_ROWS), model
    ).collect()
    expected = [
        (doc_id, not has_letter(text), not has_letter(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(r.doc_id, r.lang_pred == "und", r.score == 0) for r in actual], expected
    )


def test_filter_keeps_only_identified_texts(spark, model):
    rng = random.Random(2)
    clean_rows = [(None, random_text(rng, 30, language)) for language in SYLLABLES]
    docs = documents(spark, [*clean_rows, (1, None), (2, "12 34"), (3, "мир и труд")])
    assert_same_rows(
        language_id.filter_by_language_score(docs, model), to_document_rows(clean_rows)
    )


def test_model_without_labels_predicts_und_and_drops_only_non_alphabetic_texts(spark):
    model = train(spark, [("some text", None)])
    assert model.predict(pa.array(["some text"]))[0].tolist() == ["und"]
    filtered_df = language_id.filter_by_language_score(
        documents(spark, EDGE_CASE_ROWS), model
    )
    assert_same_rows(
        filtered_df,
        to_document_rows([row for row in EDGE_CASE_ROWS if has_letter(row[1])]),
    )
    assert language_id.identify_languages(documents(spark, []), model).isEmpty()


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 100)
    features = (rng.normal(size=(200, 8)) + 0.5 * labels[:, None]).astype(
        np.float32
    ) / 4
    weights = language_id.fit_svm(features, labels)
    hinge_loss = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (hinge_loss * labels) @ features, abs=0.05)

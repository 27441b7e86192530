"""Identify languages in two steps: first the family, then the language within it.

Both steps use one-vs-one classification. A linear support vector machine (SVM) is trained for each
pair of families and for each pair of languages within a family, so closely related languages get a
dedicated classifier. The features are hashed byte n-grams of the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.arrays import to_binary_array, to_bytes
from limitwatch.llm.tables import (
    select_id_and_text,
    is_held_out,
    read_corpus_table,
    with_safe_column_names,
)
from limitwatch.runtime import create_small_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
ROWS_PER_CLASS = 1500
MIN_SCORE = 0.35
MAX_LANGUAGES = 300

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_NGRAM_SIZES = (2, 3, 4)
_TEXTS_PER_BATCH, _BYTES_PER_STEP = 128, 1 << 16
_FOLDS, _HELD_OUT_FOLD = 4, 2
_PENALTY, _TOLERANCE, _MAX_EPOCHS = 1.0, 1e-3, 100
# Scales the sigmoid so that a full SVM margin of 1 maps to 95% confidence.
_MARGIN_SCALE = 3.0
# Keeps letters and all non-ASCII bytes; maps digits, punctuation and whitespace to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)

# A class is either a family's languages or a single language. Each SVM separates a pair of classes.
LanguageGroup = tuple[str, ...]
ClassPair = tuple[LanguageGroup, LanguageGroup]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-grams' relative frequencies."""
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, text in enumerate(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        letters = b" %b   " % (text or b"").translate(_LETTER_TRANSLATION_TABLE)
        byte_windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
        for start in range(0, len(byte_windows), _BYTES_PER_STEP):
            chunk = byte_windows[start : start + _BYTES_PER_STEP]
            chunk = chunk[chunk & 0xFFFF != 0x2020]
            ngrams = np.concatenate(
                [chunk & ((1 << 8 * size) - 1) for size in _NGRAM_SIZES]
            )
            buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
            features[row] += np.bincount(buckets, minlength=_N_FEATURES)
    return np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1))


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    Class weights are balanced, so both classes contribute equally regardless of their row counts.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    regularization = class_sizes / (_PENALTY * len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + regularization
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + regularization[row] * duals[row]
            )
            step = max(-duals[row], -gradient / hessian_diag[row])
            if step:
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    return weights


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


def _to_singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


@dataclass(frozen=True)
class LanguageModel:
    """Trained language families and pairwise SVM weights. A positive margin favors the first class."""

    families: list[LanguageGroup]
    weights: dict[ClassPair, np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the combined confidence of both steps, from 0 to 1."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        features = extract_text_features(texts)
        has_letter = _has_letter(texts)
        predicted_families, family_confidence = self._tournament(
            features, self.families
        )
        for family_index, family in enumerate(self.families):
            mask = has_letter & (predicted_families == family_index)
            language_indices, language_confidence = self._tournament(
                features[mask], _to_singleton_groups(family)
            )
            languages[mask] = np.array(family, object)[language_indices]
            scores[mask] = family_confidence[mask] * language_confidence
        return languages, scores

    def _tournament(
        self, features: np.ndarray, classes: list[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and confidence using one-vs-one voting.

        A class's confidence is its minimum over all pairwise comparisons, and also breaks ties.
        """
        votes = np.zeros((len(classes), len(features)))
        confidence = np.ones((len(classes), len(features)))
        for first, second in combinations(range(len(classes)), 2):
            margin = features @ self.weights[classes[first], classes[second]]
            for class_index, class_margin in ((first, margin), (second, -margin)):
                votes[class_index] += class_margin > 0
                probability = 1 / (1 + np.exp(-_MARGIN_SCALE * class_margin))
                confidence[class_index] = np.minimum(
                    confidence[class_index], probability
                )
        predicted = (votes + confidence).argmax(axis=0)
        return predicted, confidence[predicted, np.arange(len(features))]


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, Iterable[str]]
) -> list[LanguageGroup]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_by_language.get(language, (language,))].append(language)
    return [tuple(members) for members in groups.values()]


def _sample_per_language(
    labelled: DataFrame, language_counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language by hash, with their row number in `place`."""
    fractions = [
        (language, 1.25 * limit / count) for language, count in language_counts.items()
    ]
    fractions = create_small_dataframe(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    return (
        labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
        .join(F.broadcast(fractions), "lang")
        .where(F.col("draw") < F.col("share"))
        .select("lang", "text", "draw")
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= limit)
    )


def _featurize_batch(batch: pa.RecordBatch) -> tasks.Columns:
    batch = batch.filter(_has_letter(batch["text"]))
    offsets = np.arange(len(batch) + 1) * _N_FEATURES
    return (
        batch["lang"],
        batch["place"],
        to_binary_array(extract_text_features(batch["text"]).ravel(), offsets),
    )


def _fit_pairwise_svm(rows: pa.Table) -> tasks.Columns:
    rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
    features = to_bytes(rows["features"])[0].view(np.float32).reshape(-1, _N_FEATURES)
    return rows["duel"][:1], [fit_svm(features, rows["sign"].to_numpy())]


def train_language_model(
    documents: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    families: Mapping[str, Iterable[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters.

    Each SVM is fitted in its own task, on at most `rows_per_class` distinct texts per class. More
    than `MAX_LANGUAGES` distinct labels raises `ValueError`, as it suggests the wrong column.
    """
    labelled = documents.select("lang", "text").where(F.col("lang").isNotNull())
    language_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    observed_families = _group_by_family(language_counts, families)
    class_sets = [observed_families, *map(_to_singleton_groups, observed_families)]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignments = [
        (pair_id, language, sign, max(1, rows_per_class // len(group)))
        for pair_id, pair in enumerate(class_pairs)
        for group, sign in zip(pair, (1, -1))
        for language in group
    ]
    assignments = create_small_dataframe(
        documents.sparkSession,
        assignments,
        "duel int, lang string, sign int, quota int",
    )
    featurized = tasks.map_text_batches(
        _sample_per_language(labelled, language_counts, rows_per_class),
        _featurize_batch,
        "lang string, place int, features binary",
        _TEXTS_PER_BATCH,
    )
    training_rows = featurized.join(F.broadcast(assignments), "lang").where(
        "place <= quota"
    )
    fitted = tasks.map_groups(
        training_rows, "duel", _fit_pairwise_svm, "duel int, weights array<float>"
    )
    weights = {pair: np.zeros(_N_FEATURES) for pair in class_pairs}
    weights |= {
        class_pairs[pair_id]: np.array(values) for pair_id, values in fitted.collect()
    }
    return LanguageModel(observed_families, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, based only on its full text.

    Text that is null or has no letters is labelled `und` with score 0, as is every text if the
    model is empty. Null and duplicate ids are preserved, other columns are ignored, and empty input
    gives an empty result. Exact ties between languages are broken alphabetically.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return tasks.map_text_batches(
        select_id_and_text(tasks.repartition_small_input(documents)),
        lambda batch: (batch["doc_id"], *broadcast_model.value.predict(batch["text"])),
        "doc_id long, lang_pred string, score double",
        _TEXTS_PER_BATCH,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with a language score of at least `min_score`, preserving all columns.

    An empty model cannot score texts, so it rejects only those with no letters.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    threshold = min_score if model.families else 0.0

    def filter_batch(batch: pa.RecordBatch) -> tasks.Columns:
        _, scores = broadcast_model.value.predict(batch["text"])
        return batch.filter(_has_letter(batch["text"]) & (scores >= threshold)).columns

    rows = with_safe_column_names(tasks.repartition_small_input(documents))
    return tasks.map_text_batches(
        rows, filter_batch, rows.schema, _TEXTS_PER_BATCH
    ).toDF(*documents.columns)


def run_language_id(
    spark: SparkSession, data_dir: str, rows_per_class: int = ROWS_PER_CLASS
) -> DataFrame:
    """Train a model with a quarter of the documents held out, then predict every document's language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(_FOLDS, _HELD_OUT_FOLD)
    model = train_language_model(documents.where(~held_out), rows_per_class)
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

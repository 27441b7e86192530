"""Helpers for building synthetic texts and DataFrames with the edge cases of real corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.runtime import create_small_dataframe

# Syllables for four synthetic languages.
SYLLABLES = {
    "en": "th ing er wh ble sh ea ly on st".split(),
    "de": "sch ung keit pf tz ü ß ge ver ach".split(),
    "fr": "eau é è oi ç aux ment ier ê que".split(),
    "es": "ción ñ rr ll ado ez í ó ue ja".split(),
}
# Null and duplicate ids, a duplicate row, and texts that are null, empty, blank or unusual.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "12 + 34 = 46"),
    (9005, "ein Wort\u00a0mit\u2003Lücken, 漢字 und 😀\x00"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one id"),
    (9007, "two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "It's <|endoftext|>the  smallest\n\nid <s>"),
]
# Column names that could collide with the jobs' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "digest",
    "salt",
    "place",
    "kept",
    "score",
    "spans",
    "_metadata",
    "a.b",
)


def random_words(rng: random.Random, n_words: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(random_words(rng, n_words, language))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text`, followed by `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def to_document_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Append the `CONFLICTING_COLUMNS` values to each row to match the output of `documents`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def by_seniority(row: tuple) -> tuple:
    return row[0] is None, row[0]


def naive_connected_components(
    n_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node in its connected component, by brute force."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels

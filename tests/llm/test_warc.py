"""Test that pages round-trip through WARC archives and captures are indexed in order."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limitwatch.llm import warc, warc_format
from limitwatch.llm.capture_index import build_capture_index, merge_runs, url_key
from limitwatch.runtime import ScratchSpace, create_small_dataframe
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a payload that mimics a WARC record and a header injection attempt.
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", "<p>same é</p>"),
    (3, "http://example.com/b", "<p>same é</p>"),
    (None, "http://example.com/c", "<p>same é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://x.test/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (7, "http://example.com/twice", "<p>twice</p>"),
    (7, "http://example.com/twice", "<p>twice</p>"),
    (8, "http://example.com/long", random_text(random.Random(0), 100_000)),
]
REVISITS = {1: 3, None: 3, 4: 5}


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = warc.run_warc_archive(
        spark, str(tmp_path), str(tmp_path / "web archive")
    )
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in REVISITS else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, REVISITS.get(page_id))
        )
    assert_same_rows([row[:5] for row in result_df.collect()], expected)

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert warc_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == len(EDGE_CASE_PAGES)
    assert warc_bytes.count("<p>same é</p>".encode()) == 1


def test_archives_and_indexes_crawl_with_skewed_urls(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    hosts = ["hot", "hot", "a", "b.c", "z"]
    crawl = [
        (
            n,
            f"http://{rng.choice(hosts)}.example/",
            "x" * (n % 7),
            start + timedelta(hours=hour),
        )
        for n, hour in enumerate(rng.sample(range(5000), 400))
    ]
    pages_df = create_small_dataframe(spark, crawl, f"{PAGE_SCHEMA}, at timestamp")
    manifest = warc.write_archives(
        pages_df, str(tmp_path), F.col("at"), 4, archive_bytes=12_000
    )
    assert manifest.count() > spark.sparkContext.defaultParallelism
    # Simulate an orphan file left by a lost executor.
    Path(unquote(urlsplit(manifest.first().archive).path)).with_name(
        "lost.warc.gz"
    ).write_text("x")
    with ScratchSpace(spark, "index") as scratch:
        records_df = scratch.table(warc.read_archives(manifest))
        payloads = {row.page_id: row.payload for row in records_df.collect()}
        index_df = build_capture_index(records_df, scratch, lines_per_range=30)
        index = index_df.orderBy("position").collect()

    is_response = [len(html) < 4 or n >= 393 for n, _, html, _ in crawl]
    assert payloads == {
        n: html.encode() if is_response[n] else None for n, _, html, _ in crawl
    }
    keys = [
        ",".join(urlsplit(page[1]).netloc.split(".")[::-1]) + ")/" for page in crawl
    ]
    expected = sorted(
        (key, f"{page[3]:%Y%m%d%H%M%S}", page[0]) for key, page in zip(keys, crawl)
    )
    for position, (entry, (key, time, page_id)) in enumerate(
        zip(index, expected, strict=True)
    ):
        capture_number = position - sorted(keys).index(key) + 1
        assert (*entry[:3], entry.capture_number) == (
            key,
            position,
            time,
            capture_number,
        )
        assert warc.fetch_record(entry.archive, entry.offset).fields[
            "warc-page-id"
        ] == str(page_id)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_small_dataframe(spark, [], PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert warc.run_warc_archive(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("damage", ["cut short", "bit flipped", "block changed"])
def test_corrupt_record_raises_error_with_offset(damage):
    record = warc_format.serialize_record({"WARC-Type": "response"}, b"some content")
    # Intentionally corrupted variants of the record.
    corrupt_records = {
        "cut short": record[:-5],
        "bit flipped": record[:30] + bytes([record[30] ^ 1]) + record[31:],
        "block changed": gzip.compress(
            gzip.decompress(record).replace(b"some", b"same")
        ),
    }
    with pytest.raises(ValueError, match=f"offset {len(record)}"):
        list(warc_format.read_records(io.BytesIO(record + corrupt_records[damage])))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.Example.org:80/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "https://blog.example.org:8443": "org,example,blog:8443)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = create_small_dataframe(
        spark, [(url,) for url in expected_keys], "url string"
    )
    assert_same_rows(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )

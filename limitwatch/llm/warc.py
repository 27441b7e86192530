"""Write web pages to WARC archives with payload deduplication, and read archives back.

Executors read and write the files directly, so the output folder must be on a shared file system
that PyArrow supports, such as HDFS, S3 or a network mount.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.capture_index import build_capture_index
from limitwatch.llm.groups import with_group_aggregates
from limitwatch.llm.tables import read_corpus_table
from limitwatch.llm.warc_format import (
    WarcRecord,
    build_http_header,
    read_records,
    sha1_base32,
    serialize_record,
)
from limitwatch.runtime import ScratchSpace, resolve_output_dir, materialize_to_parquet
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.store import StoredTable

ARCHIVE_BYTES = 1 << 30
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, url string, "
    "date string, page_id long, original_id string, payload_digest string, payload_bytes long, "
    "payload binary"
)


def _build_captures(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    """Return each page with its payload hash and a deterministic, content-derived record id."""
    date = F.lit(UNKNOWN_DATE)
    if fetched_at is not None:
        fetched_at_utc = F.convert_timezone(None, F.lit("UTC"), fetched_at)
        date = F.coalesce(
            F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), date
        )
    return (
        pages.select(
            "page_id", "url", date.alias("date"), F.nvl("html", F.lit("")).alias("text")
        )
        .withColumn("sha1", F.sha1("text"))
        .withColumn(
            "record_id", F.md5(F.to_json(F.struct("page_id", "url", "date", "sha1")))
        )
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each revisit's `record_id`, with the capture that stores its payload as `original`."""
    capture = F.struct("page_id", "record_id", "url", "date")
    return (
        with_group_aggregates(captures, "sha1", "record_id", original=(F.max, capture))
        .where(F.col("original.record_id") != F.col("record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _encode_uri(url: str | None) -> str:
    return quote(url or UNKNOWN_URL, safe=string.punctuation)


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _serialize_page_record(page: dict) -> bytes:
    payload, original = page["text"], page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, build_http_header(len(payload)) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(original["record_id"]),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return serialize_record(fields, build_http_header(len(payload)))


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def _write_files(
    folder: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    pages = (
        page
        for batch in tasks.rebatch_by_text_size(batches)
        for page in batch.to_pylist()
    )
    records = map(_serialize_page_record, pages)
    for first_record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                file.write(record)
                n_records += 1
                if file.tell() >= archive_bytes:
                    break
            n_bytes = file.tell()
        yield [uri], [n_records], [n_bytes]


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return the archive manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the rest as revisits. Null ids sort first, and a hash
    breaks ties. Duplicate rows produce duplicate records. Null html is treated as empty, a null URL
    becomes `UNKNOWN_URL`, and without `fetched_at` the date defaults to `UNKNOWN_DATE`. Other
    columns are ignored.

    The manifest (`archive`, `n_records`, `n_bytes`) is stored at `<folder>/manifest`. It lists only
    files from successful tasks, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    captures = _build_captures(tasks.repartition_small_input(pages), fetched_at)
    write_partition = partial(
        _write_files, HadoopPath(spark, f"{folder}/archives").uri(), archive_bytes
    )
    manifest = StoredTable(spark, f"{folder}/manifest")
    with ScratchSpace(spark, "revisits") as scratch:
        large_captures = captures.where(
            F.octet_length("text") >= min_revisit_bytes
        ).drop("text")
        revisits = scratch.table(_find_revisits(scratch.table(large_captures)))
        rows = captures.join(revisits, "record_id", "left")
        rows = rows.withColumn("text", F.col("text").cast("binary"))
        manifest.replace(
            tasks.map_partitions(
                rows, write_partition, "archive string, n_records long, n_bytes long"
            )
        )
    return manifest.read()


def _record_to_row(record: WarcRecord, with_payloads: bool) -> tuple:
    get_field = record.fields.get
    payload = record.payload() if get_field("warc-type") == "response" else None
    header_digest = get_field("warc-payload-digest", "").removeprefix("sha1:")
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-target-uri"),
        get_field("warc-date"),
        int(get_field("warc-page-id")) if get_field("warc-page-id") else None,
        get_field("warc-refers-to"),
        header_digest if payload is None else sha1_base32(payload),
        None if payload is None else len(payload),
        payload if with_payloads else None,
    )


def _read_archive_rows(uri: str, with_payloads: bool) -> Iterator[tuple]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        try:
            for offset, length, record in read_records(file):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield uri, offset, length, *_record_to_row(record, with_payloads)
        except ValueError as error:
            raise ValueError(f"{uri}: {error}") from error


def read_archives(manifest: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the file URIs in the `archive` column.

    Files are streamed, and a corrupt file fails the job. A response's `payload_digest` and
    `payload_bytes` are computed from the bytes read. A revisit has no payload; `original_id`
    references the record that stores it.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
        rows = (row for uri in uris for row in _read_archive_rows(uri, with_payloads))
        while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
            yield [*map(list, zip(*chunk))]

    archives = manifest.select("archive").repartition(max(1, manifest.count()))
    return tasks.map_partitions(archives, read_partition, _RECORD_SCHEMA)


def fetch_record(archive: str, offset: int) -> WarcRecord:
    """Read a single record at the archive and offset given by an index entry."""
    filesystem, path = _resolve_filesystem(archive)
    with filesystem.open_input_file(path) as file:
        file.seek(offset)
        return next(read_records(file))[2]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes` and `refers_to` page id from its original response."""
    is_response = F.col("record_type") == "response"
    response = F.when(is_response, F.struct("page_id", "payload_bytes"))
    keyed = records.withColumn("holder", F.coalesce("original_id", "record_id"))
    resolved = with_group_aggregates(
        keyed, "holder", "offset", response=(F.max, response)
    )
    return resolved.withColumns(
        {
            "payload_bytes": F.col("response.payload_bytes"),
            "refers_to": F.when(~is_response, F.col("response.page_id")),
        }
    ).drop("holder", "response")


def run_warc_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and build a capture index sorted by URL and time."""
    folder = resolve_output_dir(spark, out_dir, "warc")
    manifest = write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    index = StoredTable(spark, f"{folder}/index")
    with ScratchSpace(spark, "records") as scratch:
        records = scratch.table(read_archives(manifest, with_payloads=False))
        index.replace(build_capture_index(records, scratch))
        indexed = resolve_revisits(records).join(index.read(), ["archive", "offset"])
        page_cols = [
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ]
        return materialize_to_parquet(
            indexed.select(*page_cols, "url_key", "position", "capture_number")
        )

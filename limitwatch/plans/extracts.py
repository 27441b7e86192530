"""Validate and load text file extracts.

Each file has a header on line 1, unquoted comma-separated data lines with the feed's required
columns, and a final line `TRAILER,<number of data lines>`.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwatch.functions.checks import holds
from limitwatch.functions.text import parse_amount, parse_date, parse_digits
from limitwatch.operators.accounts import union_tables
from limitwatch.runtime import ScratchSpace, resolve_output_dir, map_concurrently
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.store import StoredTable
from limitwatch.sources.tables import read_table

TRAILER = "TRAILER,"
QUARANTINE = "quarantine"
# Line IDs restart with each delivery, so the key also includes the file name.
_LINE_KEY = ["line_id", "file_name"]
# Lineage columns that trace each stored row to its source line.
LINE_COLUMNS = (*_LINE_KEY, "line_hash")

# The fields of each feed's lines, in the order of its table's required columns.
FEED_FIELDS = {
    "base": ("acct_num", "amount", "offer_amount"),
    "call_record": ("acct_num", "event_date"),
    "decision": ("acct_num", "code", "event_date"),
    "change_record": ("acct_num", "amount"),
    "letter": ("acct_num", "code", "language", "event_date"),
}
# Parser for each field; None leaves the field as a string.
_FIELD_READERS = {
    "acct_num": parse_digits,
    "amount": parse_amount,
    "offer_amount": parse_amount,
    "code": None,
    "language": None,
    "event_date": parse_date,
}


def _is_trailer() -> Column:
    return holds(F.col("line_text").startswith(TRAILER))


def is_data_line() -> Column:
    """Return a predicate matching lines that are neither a header nor a trailer."""
    return (F.col("line_no") != 1) & ~_is_trailer()


def extract_control_totals(extract_line: DataFrame) -> DataFrame:
    """Return each file's data line count, last trailer's declared count and line numbering errors.

    `verdict` is the first match among 'bad_trailer', 'count_differs', 'bad_numbering' and 'ok'.
    Lines are aggregated without sorting, so even a very large file is processed in parallel.
    """
    trailer_id = F.when(_is_trailer(), F.col("line_id"))
    declared_count = F.when(
        _is_trailer(), parse_digits(F.substr("line_text", F.lit(len(TRAILER) + 1)))
    )
    line_stats = extract_line.groupBy("file_name", "line_no").agg(
        F.count("*").alias("rows"),
        F.count_if(is_data_line()).alias("data_lines"),
        F.bool_or(_is_trailer()).alias("has_trailer"),
        F.max_by(declared_count, trailer_id).alias("declared"),
    )
    line_no = F.col("line_no")
    file_stats = line_stats.groupBy("file_name").agg(
        F.sum("data_lines").alias("data_lines"),
        F.max_by("declared", F.when(F.col("has_trailer"), line_no)).alias(
            "declared_lines"
        ),
        (F.greatest(F.max(line_no), F.lit(0)) - F.count_if(line_no > 0)).alias(
            "skipped_numbers"
        ),
        F.count_if(F.col("rows") > 1).alias("repeated_numbers"),
    )
    verdict = (
        F.when(F.col("declared_lines").isNull(), "bad_trailer")
        .when(F.col("declared_lines") != F.col("data_lines"), "count_differs")
        .when(F.col("skipped_numbers") + F.col("repeated_numbers") > 0, "bad_numbering")
        .otherwise("ok")
    )
    return file_stats.withColumn("verdict", verdict)


def run_extract_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract file's trailer count and line numbering before loading."""
    return extract_control_totals(read_table(spark, data_dir, "extract_line"))


def _value_for_feed(values: dict[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed, value) for feed, value in values.items())
    )


def _field_text(field: str) -> Column:
    """Return the trimmed field, or null if it is empty or not defined for the line's feed."""
    positions = {
        feed: names.index(field)
        for feed, names in FEED_FIELDS.items()
        if field in names
    }
    return F.nullif(F.trim(F.get("pieces", _value_for_feed(positions))), F.lit(""))


def parse_extract_lines(extract_line: DataFrame) -> DataFrame:
    """Parse data lines into typed fields and add a `reject_reason`.

    The reason is the first match among 'unknown_feed', 'field_count' and 'bad_value'. All typed
    fields are null for rejected lines. An empty field is a valid null.
    """
    # One token more than the widest feed is enough to detect lines with too many fields.
    max_tokens = max(map(len, FEED_FIELDS.values())) + 1
    tokens = F.split(F.coalesce("line_text", F.lit("")), ",", max_tokens)
    raw_cols = {field: F.col(f"{field}_text") for field in _FIELD_READERS}
    parsed_cols = {
        f: parse(raw_cols[f]) if parse else raw_cols[f]
        for f, parse in _FIELD_READERS.items()
    }
    lines = (
        extract_line.where(is_data_line())
        .withColumn("pieces", tokens)
        .withColumns({f"{field}_text": _field_text(field) for field in raw_cols})
        .withColumns(parsed_cols)
    )
    expected_count = _value_for_feed(
        {feed: len(names) for feed, names in FEED_FIELDS.items()}
    )
    parse_failures = [
        text.isNotNull() & F.col(field).isNull() for field, text in raw_cols.items()
    ]
    reason = (
        F.when(expected_count.isNull(), "unknown_feed")
        .when(F.size("pieces") != expected_count, "field_count")
        .when(reduce(operator.or_, parse_failures), "bad_value")
    )
    is_accepted = F.col("reject_reason").isNull()
    return lines.withColumn("reject_reason", reason).select(
        *TABLES["extract_line"].required,
        "reject_reason",
        *(F.when(is_accepted, F.col(field)).alias(field) for field in raw_cols),
    )


def open_loaded_table(spark: SparkSession, out_dir: str, name: str) -> StoredTable:
    """Open a feed's table of accepted rows (with its declared column names) or the `QUARANTINE`."""
    return StoredTable(spark, f"{out_dir}/extracts/{name}")


def typed_columns(feed: str) -> list[Column]:
    """Return a feed's parsed fields, aliased to the target table's column names."""
    column_mapping = zip(FEED_FIELDS[feed], TABLES[feed].required, strict=True)
    return [F.col(field).alias(column) for field, column in column_mapping]


def _validate_lines_unchanged(parsed: DataFrame, tables: list[StoredTable]) -> None:
    existing_dfs = [
        table.read().select(*LINE_COLUMNS) for table in tables if table.exists
    ]
    if not existing_dfs:
        return
    existing_lines = union_tables(*existing_dfs).withColumnRenamed(
        "line_hash", "known_hash"
    )
    if (
        line := parsed.join(existing_lines, _LINE_KEY)
        .where("line_hash != known_hash")
        .first()
    ):
        raise ValueError(
            f"line {line.line_id} of {line.file_name} was loaded with other content"
        )


def load_extracts(extract_line: DataFrame, out_dir: str) -> None:
    """Append accepted lines to their feed's table and rejected lines to the quarantine.

    The load is idempotent: lines already in a table are skipped, so retries and duplicate
    deliveries are safe. If a previously loaded line has changed, the load fails before writing.
    """
    spark = extract_line.sparkSession
    tables = {
        name: open_loaded_table(spark, out_dir, name)
        for name in [*FEED_FIELDS, QUARANTINE]
    }
    is_rejected = F.col("reject_reason").isNotNull()
    routing_cols = {
        "destination": F.when(is_rejected, QUARANTINE).otherwise(F.col("feed")),
        "line_hash": F.xxhash64("feed", "line_text"),
        "line_text": F.when(is_rejected, F.col("line_text")),
    }

    def load_table(name: str) -> None:
        if name == QUARANTINE:
            columns = [*TABLES["extract_line"].required, "reject_reason", "line_hash"]
        else:
            columns = [*LINE_COLUMNS, *typed_columns(name)]
        df = parsed.where(F.col("destination") == name).select(*columns)
        table = tables[name]
        table.append(
            df.join(table.read(), _LINE_KEY, "left_anti") if table.exists else df
        )

    with ScratchSpace(spark, "parsed_lines") as scratch:
        # Parse once and partition by destination, so each load scans only its own partition.
        routed = parse_extract_lines(extract_line).withColumns(routing_cols)
        parsed = scratch.table(routed, split_by="destination")
        _validate_lines_unchanged(parsed, list(tables.values()))
        map_concurrently(spark, load_table, tables)


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the load result of every data line from the five feed tables and the quarantine."""
    accepted_dfs = [
        open_loaded_table(spark, out_dir, feed)
        .read()
        .toDF(*LINE_COLUMNS, *fields)
        .withColumn("feed", F.lit(feed))
        for feed, fields in FEED_FIELDS.items()
    ]
    lines = union_tables(
        open_loaded_table(spark, out_dir, QUARANTINE).read(), *accepted_dfs
    )
    return lines.select("line_id", "feed", "reject_reason", *_FIELD_READERS)


def run_load_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load extract lines into typed tables and quarantine the lines that fail to parse."""
    extract_line = read_table(spark, data_dir, "extract_line")
    out_dir = resolve_output_dir(spark, out_dir, "extracts")
    load_extracts(extract_line, out_dir)
    return loaded_lines(spark, out_dir)

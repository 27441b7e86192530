"""Lossless CSV reading and writing.

The dialect is UTF-8 with a header line, LF line endings and doubled quotes inside quoted fields.
An empty field is null and `""` is an empty string. Spaces and line breaks in a field are preserved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from limitwatch.functions.text import parse_amount
from limitwatch.sources.schemas import TABLES
from limitwatch.sources.tables import conform_to_schema

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable (one task reads each), so cap the records per file.
WRITE_OPTIONS = _DIALECT | {"maxRecordsPerFile": "1000000"}
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    # Spark substitutes this sentinel for unquoted empty fields and then reads it as null. A random
    # value ensures that no real string is mistaken for null.
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "enableDateTimeParsingFallback": "false",
}


def csv_path(csv_dir: str, name: str) -> str:
    """Return the path of a table's export, `<name>.csv`, which may be a file or a directory."""
    return f"{str(csv_dir).rstrip('/')}/{name}.csv"


def validate_column_count(columns: Sequence[str]) -> None:
    """Require at least two columns. With one, a null becomes a blank line, which readers skip."""
    if len(columns) < 2:
        raise ValueError(
            f"a CSV file needs at least two columns to keep all rows, not {columns}"
        )


def write_csv_table(table: DataFrame, csv_dir: str, name: str) -> None:
    """Export a table to a new directory of CSV files."""
    validate_column_count(table.columns)
    table.write.options(**WRITE_OPTIONS).csv(csv_path(csv_dir, name))


def read_csv_table(
    spark: SparkSession, csv_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table's CSV export with its declared schema; undeclared columns remain strings.

    A malformed value fails the read, because coercing it to null could falsely report a missing
    letter or hide an incorrect limit. `options` override Spark's CSV options, such as `dateFormat`.
    """
    path = csv_path(csv_dir, name)
    declared_types = TABLES[name].columns
    reader = spark.read.options(**(READ_OPTIONS | options))
    types = {
        c: declared_types.get(c.lower(), StringType()) for c in reader.csv(path).columns
    }
    # Read amounts as strings, because Spark would parse "12,50" as 1250 and round "0.005".
    amount_cols = [
        column
        for column, data_type in types.items()
        if isinstance(data_type, DecimalType)
    ]
    fields = [
        StructField(c, StringType() if c in amount_cols else t)
        for c, t in types.items()
    ]
    raw_df = reader.schema(StructType(fields)).csv(path)
    return conform_to_schema(
        raw_df.withColumns({c: _parse_amount_strict(name, c) for c in amount_cols}),
        name,
    )


def _parse_amount_strict(table: str, column: str) -> Column:
    text = F.col(column)
    parse_error = F.raise_error(
        F.concat(F.lit(f"{table}.{column} holds an unreadable amount: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parse_amount(text), parse_error))

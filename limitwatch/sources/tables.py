"""Read the campaign tables and validate them against their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from limitwatch.runtime import map_concurrently
from limitwatch.sources.files import HadoopPath
from limitwatch.sources.schemas import AUDITED_TABLES, TABLES

# Session config key for the pattern used to parse date strings.
DATE_FORMAT_SETTING = "spark.limitwatch.dateFormat"
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type or value."""


def table_path(data_dir: str, name: str) -> str:
    """Return the table's `<name>.parquet` path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _resolve_date_format(spark: SparkSession, date_format: str | None) -> str:
    return date_format or spark.conf.get(DATE_FORMAT_SETTING, "yyyy-MM-dd")


def _integer_digits_and_scale(data_type: DataType) -> tuple[int, int] | None:
    """Return (integer digits, scale) for integral and decimal types, or None for other types."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (
        (_INTEGER_PRECISION[data_type], 0) if data_type in _INTEGER_PRECISION else None
    )


def _is_safe_upcast(source_type: DataType, target_type: DataType) -> bool:
    if source_type == NullType() or (source_type, target_type) == (
        DateType(),
        TimestampNTZType(),
    ):
        return True
    source = _integer_digits_and_scale(source_type)
    target = _integer_digits_and_scale(target_type)
    if not (source and target) or source[1] > target[1]:
        return False
    return (
        source[0] < target[0]
        or source[0] == target[0]
        and isinstance(target_type, DecimalType)
    )


def _cast_with_loss_check(
    column: str, source_type: DataType, target_type: DataType, date_format: str
) -> tuple[Column, Column] | None:
    """Return the cast column and a data loss flag, or None if the cast is unsupported."""
    source_col = F.col(column)
    if _is_safe_upcast(source_type, target_type):
        return source_col.cast(target_type), F.lit(False)
    if _integer_digits_and_scale(source_type) and _integer_digits_and_scale(
        target_type
    ):
        cast_col = source_col.try_cast(target_type)
        return cast_col, ~cast_col.try_cast(source_type).eqNullSafe(source_col)
    if isinstance(source_type, StringType) and target_type == DateType():
        cast_col = F.try_to_date(source_col, date_format)
        return cast_col, source_col.isNotNull() & cast_col.isNull()
    return None


def conform_to_schema(
    df: DataFrame, name: str, date_format: str | None = None
) -> DataFrame:
    """Validate a DataFrame from any source, renaming and casting columns to the declared schema.

    Names match case-insensitively, and undeclared columns pass through. Integral and decimal types
    of any precision are accepted, as are date strings in `date_format`, which defaults to the
    `DATE_FORMAT_SETTING` config value or else `yyyy-MM-dd`. Potentially lossy casts are validated
    eagerly on all values, because a rounded amount or a date parsed as null would be reported as a
    campaign error. Floating-point amounts are rejected for the same reason. A streaming DataFrame
    cannot be validated up front, so its query fails on the first lossy value.
    """
    spec = TABLES[name]
    date_format = _resolve_date_format(df.sparkSession, date_format)
    source_fields = {field.name.lower(): field for field in df.schema}
    matched_fields = {
        column: source_fields[column]
        for column in spec.columns
        if column in source_fields
    }
    renames = {
        field.name: column
        for column, field in matched_fields.items()
        if field.name != column
    }
    df = df.withColumnsRenamed(renames) if renames else df
    errors = [
        f"{column} is absent" for column in spec.required if column not in source_fields
    ]
    casts, loss_checks = {}, {}
    for column, field in matched_fields.items():
        source_type = field.dataType
        target_type = spec.columns[column]
        if source_type == target_type:
            continue
        if conversion := _cast_with_loss_check(
            column, source_type, target_type, date_format
        ):
            casts[column], is_lossy = conversion
            if df.isStreaming:
                cast_error = F.raise_error(
                    f"table {name}: a {column} is no {target_type.simpleString()}"
                )
                casts[column] = F.when(is_lossy, cast_error).otherwise(casts[column])
            elif not _is_safe_upcast(source_type, target_type):
                loss_checks[column] = F.min(
                    F.when(is_lossy, F.col(column).cast("string"))
                )
        else:
            errors.append(
                f"{column} is {source_type.simpleString()}, not {target_type.simpleString()}"
            )
    if loss_checks:
        errors += [
            f"{column} holds {invalid_value!r}, which is no {spec.columns[column].simpleString()}"
            for column, invalid_value in zip(
                loss_checks, df.agg(*loss_checks.values()).first()
            )
            if invalid_value is not None
        ]
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def conform_and_union(
    dfs: Iterable[DataFrame], name: str, date_format: str | None = None
) -> DataFrame:
    """Apply `conform_to_schema` to each of a table's DataFrames and union the results by name."""
    conformed_dfs = (conform_to_schema(df, name, date_format) for df in dfs)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), conformed_dfs
    )


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> list[DataFrame]:
    """Read a table's raw files, returning one DataFrame per distinct Parquet schema."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    files = sorted(map(unquote, df.inputFiles()))
    schemas = map_concurrently(
        spark, lambda file: HadoopPath(spark, file).parquet_schema(), files
    )
    files_by_schema = defaultdict(list)
    for schema, file in zip(schemas, files):
        files_by_schema[schema].append(file)
    if len(files_by_schema) <= 1:
        return [df]
    return [
        spark.read.option("basePath", path).parquet(*group)
        for group in files_by_schema.values()
    ]


def read_table(
    spark: SparkSession, data_dir: str, name: str, date_format: str | None = None
) -> DataFrame:
    """Read and validate a Parquet table from `data_dir`. Its files may have different schemas.

    Schemas are merged on the executors. Files are grouped by schema only if that merge fails.
    """
    try:
        dfs = [spark.read.parquet(table_path(data_dir, name), mergeSchema=True)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        dfs = read_deliveries(spark, data_dir, name)
    return conform_and_union(dfs, name, date_format)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, date_format: str | None = None
) -> list[DataFrame]:
    """Return validated tables in the requested order, listing their files concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, date_format), names
    )


def read_audited_tables(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> dict[str, DataFrame]:
    """Return the offer list and the four log tables, keyed by table name."""
    tables = read_tables(spark, data_dir, *AUDITED_TABLES, date_format=date_format)
    return dict(zip(AUDITED_TABLES, tables))


def input_stamp(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    date_format: str | None = None,
) -> int:
    """Fingerprint the tables' file metadata and date format without reading file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load([table_path(data_dir, name) for name in names])
    date_format_col = F.lit(_resolve_date_format(spark, date_format))
    fingerprint = F.bit_xor(
        F.xxhash64("path", "length", "modificationTime", date_format_col)
    )
    return files.agg(fingerprint).first()[0]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the offer list and the four log tables as temp views under their table names."""
    for name, df in read_audited_tables(spark, data_dir).items():
        df.createOrReplaceTempView(name)

"""Append-only, deduplicated Parquet tables with idempotent writes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limitwatch.runtime import cached
from limitwatch.sources.files import HadoopPath

_DIGEST, _DIGEST_BYTES = "row_digest", 32
_ORDER = "row_order"


def add_files(
    rows: DataFrame, folder: HadoopPath, split_by: str | None = None, **options
) -> None:
    """Write `rows` to a staging directory, then atomically move each file into `folder`.

    Spark's append mode is avoided because it could also commit files left by a killed write.
    """
    staging_dir = folder / f"_incoming-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(staging_dir.path, partitionBy=split_by)
    for partition in staging_dir.names() if split_by else ["."]:
        for name in (staging_dir / partition).names():
            (staging_dir / partition / name).move_to(folder / partition / name)
    staging_dir.remove()


class DeduplicatedTable:
    """A table of distinct rows under null-safe equality. Concurrent writers are not supported.

    Each row is stored with its SHA-256 digest, so deduplication only has to read digests.
    `split_by` is a non-null, low-cardinality partition column, such as a month. An append reads
    only the partitions present in its input.

    `order_by` is an integer sort key expression, such as a day number. The key is stored and files
    are sorted by it, so an append to a partitioned table skips files and pages outside the input's
    key range in each partition. Rows stored without a sort key are never skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
        order_by: Column | None = None,
    ):
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._split_by = split_by
        self._splits = [split_by] if split_by else []
        self._order_by = order_by

    def read(self) -> DataFrame:
        """Read the table without its internal digest and sort key columns."""
        return self._stored().select(*self._schema.names)

    def add(self, rows: DataFrame, *, all_new: bool = False) -> None:
        """Append rows not already in the table. Duplicates are combined before the shuffle.

        A caller that has already read the table can pass `all_new=True` to avoid a second scan,
        but must guarantee that the rows are distinct and not yet stored.
        """
        rows = rows.select(*self._schema.names)
        if all_new:
            self._write(self._with_digest(self._rebalanced(rows)))
            return
        rows = self._with_digest(rows.distinct())
        if not self._folder.names():
            self._write(self._rebalanced(rows))
        elif self._split_by:
            with cached(rows):
                self._write(
                    self._rebalanced(
                        rows.join(self._stored_near(rows), _DIGEST, "anti")
                    )
                )
        else:
            self._write(self._rebalanced(rows.join(self._stored(), _DIGEST, "anti")))

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self._splits)

    def _write(self, rows: DataFrame) -> None:
        if self._order_by is not None:
            rows = rows.sortWithinPartitions(*self._splits, self._order_by)
            rows = rows.withColumn(_ORDER, self._order_by.cast("long"))
        add_files(rows, self._folder, self._split_by)

    def _stored_near(self, rows: DataFrame) -> DataFrame:
        """Return stored rows that could match `rows`, pruned by partition and sort key range."""
        sort_key = F.lit(None) if self._order_by is None else self._order_by
        stats = (
            rows.groupBy(F.col(self._split_by).alias("value"))
            .agg(
                F.count("*").alias("size"),
                F.min(sort_key).alias("low"),
                F.max(sort_key).alias("high"),
            )
            .collect()
        )
        stored = self._stored().where(
            F.col(self._split_by).isin([s.value for s in stats])
        )
        if self._order_by is not None:
            range_filters = (
                f"{_ORDER} BETWEEN {s.low} AND {s.high}"
                for s in stats
                if s.low is not None
            )
            stored = stored.where(" OR ".join([f"{_ORDER} IS NULL", *range_filters]))
        # A semi-join prefilter avoids shuffling stored digests only if the input can be broadcast.
        broadcast_bytes = sum(s.size for s in stats) * _DIGEST_BYTES
        if broadcast_bytes <= self._spark._jconf.autoBroadcastJoinThreshold():
            return stored.join(F.broadcast(rows.select(_DIGEST)), _DIGEST, "semi")
        return stored

    def _with_digest(self, rows: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct(*self._schema.names))
        return rows.withColumn(_DIGEST, F.unhex(F.sha2(row_json, 256)))

    def _stored(self) -> DataFrame:
        schema = StructType([*self._schema]).add(_DIGEST, "binary").add(_ORDER, "long")
        paths = [self._folder.path] if self._folder.exists() else []
        return self._spark.read.schema(schema).parquet(*paths)

"""Incrementally ingest an append-only log into a stored table in batches, exactly once per row.

Each commit records a high watermark, such as a load time, and the log's row count up to that
watermark. Watermark values are not unique, so the next run rechecks the count to detect late rows:

- Late rows at the watermark are identified using a snapshot of the rows already ingested there.
- Late rows before the watermark cannot be identified, so the table is rebuilt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwatch.sources.store import MergedTable, StoredTable

DEFAULT_BATCHES = 3

_log = logging.getLogger(__name__)


def ingest_pending_rows(
    source: DataFrame,
    watermark_column: str,
    table: StoredTable,
    num_batches: int = 1,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    *,
    is_serial_number: bool = False,
) -> None:
    """Ingest unprocessed rows into the table in consecutive batches of roughly equal size.

    `watermark_column` must be non-null and increase as rows arrive. If `is_serial_number` is set,
    rows at or below the watermark are treated as redelivered duplicates and skipped. `transform`
    is applied to each batch before writing. A new table is created even if the source is empty.
    """
    position = F.col(watermark_column)
    data_type = source.schema[watermark_column].dataType

    def to_literal(text: str) -> Column:
        return F.lit(text).cast(data_type)

    write_incremental = write = (
        table.upsert if isinstance(table, MergedTable) else table.append
    )
    watermark_snapshot = StoredTable(source.sparkSession, f"{table.path}/last_rows")
    pending = source
    if (watermark := table.progress.get("through")) is not None:
        pending = source.where(position > to_literal(watermark))
        ingested_count = table.progress["taken"]
        if (
            not is_serial_number
            and source.where(position <= to_literal(watermark)).count() > ingested_count
        ):
            earlier_count = source.where(position < to_literal(watermark)).count()
            if (
                watermark_snapshot.progress == table.progress
                and earlier_count + watermark_snapshot.read().count() == ingested_count
            ):
                pending = pending.union(
                    source.where(position == to_literal(watermark)).exceptAll(
                        watermark_snapshot.read()
                    )
                )
            else:
                _log.warning(
                    "%s: rows arrived before %s; starting over", table.path, watermark
                )
                pending, write = source, table.replace

    upper_bounds = _batch_upper_bounds(pending, watermark_column, num_batches)
    if not upper_bounds:
        if not table.exists:
            write(transform(source.limit(0)))
        return
    cumulative_counts = source.agg(
        *(F.count_if(position <= to_literal(bound)) for bound in upper_bounds)
    ).first()
    for bound, ingested_count in zip(upper_bounds, cumulative_counts):
        write(
            transform(pending.where(position <= to_literal(bound))),
            through=bound,
            taken=ingested_count,
        )
        pending = pending.where(position > to_literal(bound))
        write = write_incremental
    if not is_serial_number:
        watermark_snapshot.replace(
            source.where(position == to_literal(upper_bounds[-1])), **table.progress
        )


def _batch_upper_bounds(
    df: DataFrame, watermark_column: str, num_batches: int
) -> list[str]:
    """Return ascending upper bounds as strings, ending with the maximum; empty if `df` is empty."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    stats = df.agg(
        F.percentile_approx(watermark_column, fractions, 100).alias("cuts"),
        F.min(watermark_column).alias("first"),
        F.max(watermark_column).alias("last"),
    ).where(F.col("last").isNotNull())
    # Percentiles are computed in floating point, so they can fall just outside the true range.
    cut_points = F.filter(
        "cuts", lambda point: point.between(F.col("first"), F.col("last"))
    )
    upper_bounds = F.array_distinct(F.array_append(cut_points, F.col("last"))).cast(
        "array<string>"
    )
    row = stats.select(upper_bounds).first()
    return row[0] if row else []

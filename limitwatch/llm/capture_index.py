"""Sort web archive captures by URL and timestamp using an external merge sort.

Each task sorts its captures into runs and splits them at shared range boundaries. The runs for each
key range are then shuffled to one task and merged with a loser tree. Boundaries are full index
lines, so even the captures of a single URL can span as many ranges as needed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwatch.llm import tasks
from limitwatch.llm.arrays import to_list_array
from limitwatch.llm.groups import with_group_aggregates
from limitwatch.runtime import ScratchSpace

LINES_PER_RANGE = 250_000
# Caps the number of range boundaries and the sample size. Past this limit, ranges grow instead.
MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the loser of its comparison. After an item is emitted, only the path
    from its run to the root is recomputed. The merge is stable: ties are broken by run order.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next_entry(run_id: int) -> tuple:
        for item in iterators[run_id]:
            return False, item, run_id
        return True, None, run_id

    winners = [None] * n_runs + [read_next_entry(run_id) for run_id in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_id = winners[1] if n_runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next_entry(run_id)
        node = (n_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_id = winner


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: `http://www.a.org:80/B?y&x#z` becomes `org,a)/b?x&y`."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
    normalized = F.regexp_replace(F.lower(F.nvl(url, F.lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def _build_index_lines(records_df: DataFrame) -> DataFrame:
    """Build one index line per capture. Key fields contain no spaces, so lines sort by field."""
    date_digits = F.regexp_replace(F.nvl("date", F.lit("")), r"\D", "")
    fields = [
        url_key(F.col("url")),
        F.rpad(date_digits, 14, "0"),
        F.nvl("record_id", F.lit("-")),
    ]
    return records_df.select(
        F.concat_ws(" ", *fields, "offset", "length", "archive").alias("line")
    )


def _sample_range_bounds(lines_df: DataFrame, lines_per_range: int) -> list[str]:
    n_lines = lines_df.count()
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(parallelism, math.ceil(n_lines / lines_per_range)), MAX_RANGES)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_lines, 1))
    sample = lines_df.sample(fraction, seed=0).toArrow()["line"].sort()
    return sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()


def _build_sorted_runs(lines_df: DataFrame, lines_per_range: int) -> DataFrame:
    range_bounds = lines_df.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(lines_df, lines_per_range)
    )

    def sort_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        unsorted = (line for batch in batches for line in batch["line"].to_pylist())
        while run := sorted(islice(unsorted, lines_per_range)):
            offsets = np.array(
                [
                    0,
                    *(bisect_left(run, bound) for bound in range_bounds.value),
                    len(run),
                ]
            )
            range_ids = np.flatnonzero(np.diff(offsets))
            yield range_ids, np.diff(offsets)[range_ids], to_list_array(
                pa.array(run), np.unique(offsets)
            )

    return tasks.map_partitions(
        lines_df, sort_and_split, "key_range long, n_lines long, run array<string>"
    )


def _merge_range(runs: pa.Table) -> tasks.Columns:
    lines = list(merge_runs(runs["run"].to_pylist()))
    return runs["lines_before"][0].as_py() + np.arange(len(lines)), lines


def build_capture_index(
    records_df: DataFrame, scratch: ScratchSpace, lines_per_range: int = LINES_PER_RANGE
) -> DataFrame:
    """Index the records returned by `read_archives`. The result is backed by `scratch`.

    Each row has a `url_key`, 14-digit `timestamp`, `archive`, `offset` and `length`. `position` is
    the 0-based global sort position, and `capture_number` is the 1-based row number within a URL
    key. Timestamp ties are broken by record ID.
    """
    runs_df = scratch.table(
        _build_sorted_runs(_build_index_lines(records_df), lines_per_range)
    )
    sizes_df = runs_df.groupBy("key_range").agg(F.sum("n_lines").alias("size"))
    range_offset = F.sum("size").over(Window.orderBy("key_range")) - F.col("size")
    offset_runs_df = runs_df.join(
        F.broadcast(sizes_df.withColumn("lines_before", range_offset)), "key_range"
    )
    merged_df = tasks.map_groups(
        offset_runs_df, "key_range", _merge_range, "position long, line string"
    )
    fields = F.split("line", " ", 6)
    index_df = scratch.table(
        merged_df.select(
            "position",
            fields[0].alias("url_key"),
            fields[1].alias("timestamp"),
            fields[5].alias("archive"),
            fields[3].cast("long").alias("offset"),
            fields[4].cast("long").alias("length"),
        )
    )
    captures_df = with_group_aggregates(
        index_df, "url_key", "position", earliest=(F.min, "position")
    )
    capture_number = F.col("position") - F.col("earliest") + 1
    return captures_df.withColumn("capture_number", capture_number).drop("earliest")

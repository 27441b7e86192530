"""Hive-style partitioned tables for external readers, containing only partition directories.

    <out>/<table>/<column>=<value>/...     the live files
    <out>/_staging/<table>/...             the next version, until it is complete
    <out>/_retired/<table>/...             replaced partitions, safe for the owner to delete

Each version is written and committed in staging, then published one partition at a time. A failure
before the commit leaves the table unchanged. After it, the next read or write finishes publishing.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from limitwatch.sources.files import HadoopPath
from limitwatch.sources.store import StoredTable


class PublishedTable:
    """The partitioned table `name` in `out_dir`. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name: str,
        split_by: str,
        file_format: str = "parquet",
    ):
        self._live = HadoopPath(spark, f"{out_dir}/{name}")
        self._retired = HadoopPath(spark, f"{out_dir}/_retired/{name}")
        self._split_by = split_by
        self._staging = StoredTable(
            spark,
            f"{out_dir}/_staging/{name}",
            split_by=split_by,
            file_format=file_format,
        )

    def read(self) -> DataFrame:
        """Finish publishing any pending commit, then read the table."""
        self._move_in()
        return self._staging.read_from(self._live.path)

    def replace(self, rows: DataFrame, only: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or just the partitions whose values are listed in `only`."""
        self._move_in()
        if only is not None:
            rows = rows.where(rows[self._split_by].isin(list(only)))
            only = [f"{self._split_by}={value}" for value in only]
        self._staging.replace(rows, only=only)
        self._move_in()

    def _move_in(self) -> None:
        """Idempotently sync the live partitions with the latest staging commit."""
        if not self._staging.exists:
            return
        self._live.create_folder()
        only = self._staging.progress["only"]
        staged_dirs = {
            path.rpartition("/")[2]: self._live.at(path)
            for path in self._staging.folders
        }
        retired_dir = self._retired / uuid.uuid4().hex[:8]
        for name, staged_dir in staged_dirs.items():
            if staged_dir.exists():
                if (self._live / name).exists():
                    (self._live / name).move_to(retired_dir / name)
                staged_dir.move_to(self._live / name)
        for name in self._live.names() - staged_dirs.keys():
            if name.startswith(f"{self._split_by}=") and (
                only is None or unquote(name) in only
            ):
                (self._live / name).move_to(retired_dir / name)

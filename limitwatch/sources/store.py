"""Result tables with atomic commits, so an interrupted job never exposes a partial write.

Overwriting a directory deletes it first, so a failure mid-write loses the table. Instead, each
write goes to a new directory, and a small commit file then lists the table's live directories:

    <table>/part-000007-3fa2c1d8/...      plain Parquet or CSV files
    <table>/commits/000000000007.json     live directories, schema, and the writing job's progress

Data and progress are committed together, so a job can resume without writing duplicates.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from limitwatch.runtime import create_small_dataframe
from limitwatch.sources import csv_files
from limitwatch.sources.files import HadoopPath

# A long-running writer retains its own replaced directories for this many further commits, which
# gives readers time to finish. Files written by earlier runs are never deleted.
KEPT_COMMITS = 20

_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}

_log = logging.getLogger(__name__)


class StoredTable:
    """A table under `path`, as of its latest commit when it was opened or last written.

    `split_by` is the partition column for writes. Readers only need the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        split_by: str | None = None,
        file_format: str = "parquet",
        write_options: dict[str, str] | None = None,
    ):
        self._spark = spark
        self._root = HadoopPath(spark, str(path))
        self._split_by = split_by
        self._format = file_format
        self._write_options = _WRITE_OPTIONS[file_format] | (write_options or {})
        # Maps each path created by this instance to the last commit that referenced it.
        self._made: dict[str, int] = {}
        commits = (self._root / "commits").names()
        self._commit: dict[str, Any] = {"number": 0, "folders": [], "progress": {}}
        if commits:
            self._commit = json.loads(
                (self._root / f"commits/{commits[-1]}").read_text()
            )

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit["number"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata passed as keyword arguments to the last committed write."""
        return dict(self._commit["progress"])

    @property
    def folders(self) -> list[str]:
        """The live data directories, for tools that read the files directly."""
        return [f"{self._root.path}/{folder}" for folder in self._commit["folders"]]

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted directories, safe to delete while no job is writing."""
        part_dirs = {name for name in self._root.names() if name.startswith("part-")}
        unused_dirs = part_dirs - set(map(_top_level_dir, self._commit["folders"]))
        return [f"{self._root.path}/{name}" for name in sorted(unused_dirs)]

    def read(self) -> DataFrame:
        """Read the table's committed data."""
        if not self._commit.get("split_by"):
            return self._reader().load(self.folders)
        df = create_small_dataframe(self._spark, [], self._schema())
        for base_path, partition_dirs in groupby(
            self.folders, key=lambda path: path.rpartition("/")[0]
        ):
            df = df.unionByName(
                self._reader().load(list(partition_dirs), basePath=base_path)
            )
        return df

    def read_from(self, folder: str) -> DataFrame:
        """Read another directory using this table's file format and schema."""
        return self._reader().load(folder).to(self._schema().toNullable())

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, [], progress)

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append `rows` to the table."""
        self._write(rows, self._commit["folders"], progress)

    def record(self, **progress: Any) -> None:
        """Commit new progress metadata for an existing table without changing its data."""
        self._publish(
            self._commit | {"number": self._commit["number"] + 1, "progress": progress}
        )

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table is stored in {self._root.path}")
        return StructType.fromJson(self._commit["schema"])

    def _reader(self) -> DataFrameReader:
        reader = self._spark.read.schema(self._schema())
        file_format = self._commit["format"]
        return reader.format(file_format).options(**_READ_OPTIONS[file_format])

    def _write(
        self, rows: DataFrame, kept: list[str], progress: dict[str, Any]
    ) -> None:
        layout = {"format": self._format, "split_by": self._split_by}
        if kept:
            self._check_fit(rows, layout)
        if self._format == "csv":
            csv_files.validate_column_count(
                [name for name in rows.columns if name != self._split_by]
            )
        version = self._commit["number"] + 1
        part_dir = f"part-{version:06d}-{uuid.uuid4().hex[:8]}"
        target = self._root / part_dir
        writer = rows.write.format(self._format).options(**self._write_options)
        writer.save(target.path, partitionBy=self._split_by)
        new_dirs = (
            [f"{part_dir}/{name}" for name in target.names()]
            if self._split_by
            else [part_dir]
        )
        commit = layout | {
            "number": version,
            "schema": rows.schema.jsonValue(),
            "folders": kept + new_dirs,
            "progress": progress,
        }
        self._made[part_dir] = version
        self._publish(commit)

    def _publish(self, commit: dict[str, Any]) -> None:
        version = commit["number"]
        commit_file = f"{version:012d}.json"
        (self._root / "commits").create_text(commit_file, json.dumps(commit, indent=1))
        _log.info(
            "%s: commit %d, progress %s", self._root.path, version, commit["progress"]
        )
        self._commit = commit
        self._made[f"commits/{commit_file}"] = version
        self._remove_own_leftovers()

    def _check_fit(self, rows: DataFrame, layout: dict[str, Any]) -> None:
        stored_schema = StructType.fromJson(self._commit["schema"])
        same_layout = all(self._commit[key] == value for key, value in layout.items())
        if (
            not same_layout
            or stored_schema.simpleString() != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not fit the table in {self._root.path}; replace it"
            )

    def _remove_own_leftovers(self) -> None:
        version = self._commit["number"]
        live_dirs = set(map(_top_level_dir, self._commit["folders"]))
        for name, last_used_version in list(self._made.items()):
            if name in live_dirs:
                self._made[name] = version
            elif version - last_used_version > KEPT_COMMITS:
                (self._root / name).remove()
                del self._made[name]


class MergedTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with the changes, not the table size.

    Each upsert appends a layer of changed rows. `merge` reduces the layers to the current rows at
    read time, and is also used to compact the table once it reaches `max_layers` layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_layers: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Return the current rows, merging layers if needed."""
        layers = super().read()
        return self._merge(layers) if len(self.folders) > 1 else layers

    def upsert(self, changes: DataFrame, **progress: Any) -> None:
        """Upsert `changes` into the table. Rows within `changes` must already be merged."""
        if len(self.folders) < self._max_layers:
            self.append(changes, **progress)
        else:
            self.replace(self._merge(super().read().unionByName(changes)), **progress)


def _top_level_dir(folder: str) -> str:
    return folder.partition("/")[0]

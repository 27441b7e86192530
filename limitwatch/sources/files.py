"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._target = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return self.at(f"{self.path}/{name}")

    def at(self, path: str) -> HadoopPath:
        """Return a `HadoopPath` for `path` using the same Spark session."""
        return HadoopPath(self._spark, path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._target).toUri().toASCIIString()

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._target)

    def version(self) -> str:
        """Return a version string based on the file's size and modification time."""
        status = self._system.getFileStatus(self._target)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._target).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._target).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._target)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._system.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Return the schema from the Parquet file's footer as a string."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._target, self._system.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory, failing if it already exists."""
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        final_path = self / name
        stream = self._system.create(temp_path._target, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(final_path)

    def create_folder(self) -> None:
        self._system.mkdirs(self._target)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._target.getParent())
        if not self._system.rename(self._target, target._target):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller has just created."""
        self._system.delete(self._target, True)

"""Directory operations on the Hadoop file system configured for the Spark session."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a file system with atomic directory renames, which streaming checkpoints also require."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, which may be a glob pattern."""
        file_system, path = self._resolve()
        statuses = file_system.globStatus(path) or []
        return sum(
            file_system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with `prefix`."""
        return [entry.name for entry in self.matching(f"{prefix}*")]

    def matching(self, pattern: str) -> list["Folder"]:
        """List the entries under this directory whose relative paths match the glob `pattern`."""
        file_system, path = (self / pattern)._resolve()
        return [
            Folder(self.spark, status.getPath().toString())
            for status in file_system.globStatus(path) or []
        ]

    def write_once(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        finish: Callable[["Folder"], None] | None = None,
    ) -> bool:
        """Write `df` as Parquet to the subdirectory `name` unless it exists. Return whether this call created it.

        Data is written to a hidden staging directory, which the `finish` callback may add to, and committed with an
        atomic rename. Readers never see partial output, and exactly one concurrent writer of a given name succeeds.
        """
        target = self / name
        if target.exists():
            return False
        staging_dir = self / f".draft-{uuid.uuid4().hex}"
        try:
            df.write.partitionBy(*partition_by).parquet(staging_dir.path)
            if finish is not None:
                finish(staging_dir)
            return staging_dir._rename(target)
        finally:
            staging_dir.discard()

    def move_to(self, parent: "Folder", name: str) -> None:
        """Move this directory to `parent / name`, unless a concurrent writer has already moved it."""
        parent.create()
        (file_system, source), (_, target) = self._resolve(), (parent / name)._resolve()
        if not file_system.rename(source, target) and not file_system.exists(target):
            raise OSError(f"Could not move {self.path} into {parent.path}.")

    def write_text(self, text: str) -> None:
        """Create a small text file at this path."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, max_bytes: int = 2**31 - 1) -> str:
        """Read up to `max_bytes` of this file as text, decompressing it if its extension matches a codec."""
        (file_system, path), hadoop = (
            self._resolve(),
            self.spark.sparkContext._jvm.org.apache.hadoop,
        )
        codec = hadoop.io.compress.CompressionCodecFactory(
            file_system.getConf()
        ).getCodec(path)
        with closing(file_system.open(path)) as stream:
            return (
                (codec.createInputStream(stream) if codec else stream)
                .readNBytes(max_bytes)
                .decode(errors="replace")
            )

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, in milliseconds since the Unix epoch."""
        file_system, path = self._resolve()
        file_system.setTimes(path, epoch_millis, -1)

    def discard(self) -> None:
        """Recursively delete this directory. Use only on directories that the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _rename(self, target: "Folder") -> bool:
        # Unlike FileSystem, FileContext fails on an existing target instead of moving the source into it.
        sc = self.spark.sparkContext
        hadoop_fs = sc._jvm.org.apache.hadoop.fs
        file_system, source = self._resolve()
        file_context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        try:
            file_context.rename(
                source,
                hadoop_fs.Path(target.path),
                sc._gateway.new_array(hadoop_fs.Options.Rename, 0),
            )
        except Py4JJavaError:
            if target.exists():
                return False
            raise
        return True

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

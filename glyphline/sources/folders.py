"""Atomic writes on a shared file system.

Spark writes to a hidden staging folder, which is then renamed into place. Readers never see partial
output, and a retry skips the write if the target folder exists. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession


def validate_name(name: str) -> str:
    """Check that a scope, stream, group or run name is a valid folder name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '.', '_' and '-'."
        )
    return name


class Folder:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def temporary_child(
        self, prefix: str, exit_stack: ExitStack | None = None
    ) -> Folder:
        """Create a uniquely named subfolder that is deleted when ``exit_stack`` closes or the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._files.deleteOnExit(child._path)
        if exit_stack:
            exit_stack.callback(self._files.cancelDeleteOnExit, child._path)
            exit_stack.callback(self._files.delete, child._path, True)
        return child

    def commit(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Atomically create the subfolder ``name`` by calling ``write_fn`` with a staging path, unless it already exists."""
        target = self / name
        if not target.exists():
            with self._staging() as staging:
                write_fn(staging.location)
                staging.move_to(target)
        return target

    def commit_by(
        self, df: DataFrame, partition_column: str, get_target: Callable[[str], Folder]
    ) -> None:
        """Write ``df`` in one pass, partitioned by ``partition_column``, then move each partition to its target folder.

        Existing targets are skipped, so retrying an interrupted call commits the remaining partitions.
        """
        with self._staging() as staging:
            df.write.partitionBy(partition_column).parquet(staging.location)
            for name in staging.names():
                target = get_target(name.removeprefix(f"{partition_column}="))
                if not target.exists():
                    (staging / name).move_to(target)

    def replace(self, write_fn: Callable[[str], None]) -> Folder:
        """Replace the ``current`` subfolder, archiving its contents under ``_earlier``, which is hidden from readers."""
        current = self / "current"
        archive = self / "_earlier"
        with self._staging() as staging:
            write_fn(staging.location)
            if current.exists():
                current.move_to(
                    archive / f"{max(map(int, archive.names()), default=0) + 1:06d}"
                )
            staging.move_to(current)
        return current

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"Could not commit {target.location}; is another job writing it?"
            )

    @contextmanager
    def _staging(self) -> Iterator[Folder]:
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            self._files.delete(staging._path, True)

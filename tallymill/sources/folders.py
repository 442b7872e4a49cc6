"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path that may or may not exist yet. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_directory(self) -> bool:
        return self._system.isDirectory(self._path)

    def first_bytes(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of the file at this path."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def has_match(self) -> bool:
        """Return whether the path, treated as a glob, matches anything."""
        return len(self._matches()) > 0

    def signature(self) -> list[tuple[str, int, int, int]]:
        """Return the path, modification time, file count and size of each glob match of this path."""
        entries = []
        for status in self._matches():
            summary = self._system.getContentSummary(status.getPath())
            entries.append(
                (
                    status.getPath().toString(),
                    status.getModificationTime(),
                    summary.getFileCount(),
                    summary.getLength(),
                )
            )
        return sorted(entries)

    def _matches(self) -> list:
        return self._system.globStatus(self._path) or []


class AtomicDirectory(Folder):
    """A directory that is created atomically. Only the instance that created it can remove it.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single
    writer at a time.
    """

    _is_ours = False

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden staging path to write to, and rename it to this directory if the block succeeds.

        A killed process leaves behind only a ``_staging-*`` directory, which readers ignore.
        """
        self._refuse_if_taken()
        staging_dir = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        )
        try:
            yield staging_dir.path
            self._refuse_if_taken()
            if not self._system.rename(staging_dir._path, self._path):
                raise OSError(f"Could not rename {staging_dir.path} to {self.path}.")
            self._is_ours = True
        finally:
            self._system.delete(staging_dir._path, True)

    def remove(self) -> None:
        """Remove the directory committed by ``staging``."""
        if not self._is_ours:
            raise PermissionError(f"{self.path} was not made by this run.")
        self._system.delete(self._path, True)

    def _refuse_if_taken(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already; nothing is ever overwritten."
            )

"""Path operations on any Hadoop-compatible file system."""

import copy
import os
import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved as Spark's own readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._new_path(child.path)
        return child

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder does not exist."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.path}/{prefix}")
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._new_path(f"{escaped}*")) or []
        )

    def entries(self) -> Iterator[tuple[str, bool]]:
        """Lazily yield ``(name, is_directory)`` for each child, unsorted. Remote listings are paginated."""
        uri = self._fs.makeQualified(self._path).toUri()
        if uri.getScheme() == "file":
            # For a local folder, Hadoop would load the entire listing at once and hide some entries.
            with os.scandir(uri.getPath()) as dir_entries:
                yield from ((entry.name, entry.is_dir()) for entry in dir_entries)
            return
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, write_fn: Callable[["Location"], None]) -> None:
        """Atomically create the child ``name``.

        ``write_fn`` writes to a hidden temporary path, which is then renamed. Readers ignore files
        left by an interrupted attempt, so a retry needs no cleanup.
        """
        temp = self / f"_attempt-{uuid.uuid4().hex}"
        target = self / name
        write_fn(temp)
        if "/" in name:
            self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(temp._path, target._path):
            raise FileExistsError(
                f"could not create {target.path}; is another job writing there?"
            )

    def remove_at_exit(self) -> None:
        """Mark scratch data that this application wrote for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Remove scratch data that this application wrote."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

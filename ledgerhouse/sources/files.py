"""Directory listing and control file I/O for any file system that Spark supports."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed via the session's Hadoop configuration. `str` returns its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme or host."""
        return self._path.toUri().getPath()

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this directory. Raises FileExistsError if it already exists."""
        temp_path = (self / f".draft-{uuid.uuid4().hex}")._path
        target_path = (self / name)._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(str(self / name))

    def delete(self) -> None:
        """Recursively delete this path. Only used on data written by the current run."""
        self._system.delete(self._path, True)

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique subdirectory name, deleting any partial output there if the block raises."""
        name = prefix + uuid.uuid4().hex
        try:
            yield name
        except BaseException:
            (self / name).delete()
            raise

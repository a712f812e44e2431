"""Manage small metadata files and folders on any file system that Spark can write to."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A local rename overwrites an existing file, so serialize renames across an application's streams.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder accessed through the session's Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the named file or subfolder exists. Defaults to this folder itself."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate files and subfolders."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child("."))
        )

    def walk(
        self, should_skip: Callable[[str], bool], prefix: str = ""
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, size, modified time in ms) for files not excluded by ``should_skip``.

        Unlike Spark's readers, this includes names that start with an underscore or a dot.
        """
        for entry in self._files.listStatus(self._child(prefix)):
            relative_path = prefix + entry.getPath().getName()
            if should_skip(relative_path):
                continue
            if entry.isDirectory():
                yield from self.walk(should_skip, f"{relative_path}/")
            else:
                yield relative_path, entry.getLen(), entry.getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file in this folder as text."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._files.rename(
                self._child(temp_name), self._child(name)
            ):
                return True
        self._files.delete(self._child(temp_name), False)
        if not self.exists(name):
            raise OSError(f"cannot create {name} in {self.path}")
        return False

    def make_child(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_child(self, label: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it when the block exits."""
        name = f"{label}-{uuid.uuid4().hex}"
        path = self.make_child(name)
        try:
            yield path
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from contextlib import suppress
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On other file systems, such as object stores, a rename may be a full copy.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str, parent: Location | None = None):
        self._spark = spark
        self._uri = uri.rstrip("/")
        self._parent = parent

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self._uri}/{child}", self)

    def __str__(self) -> str:
        return self._uri

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's immediate files and subdirectories."""
        return sorted(
            item.getPath().getName()
            for item in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Create this file with its full content in one step, or return False if it already exists.

        This is atomic on HDFS, local disks, NFS and any other file system with atomic renames.
        """
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft", self)
        temp_file.write_bytes(text.encode())
        try:
            return self._take_over(temp_file._path)
        finally:
            temp_file.remove()

    def can_move_to(self, dest: Location) -> bool:
        """Return whether both locations share a file system that renames without copying."""
        source_fs = self._file_system.getUri()
        dest_fs = dest._file_system.getUri()
        return (
            source_fs.equals(dest_fs)
            and source_fs.getScheme() in _ATOMIC_RENAME_SCHEMES
        )

    def move_to(self, dest: Location) -> bool:
        """Rename this path to ``dest``, or return False if the rename fails or ``dest`` exists.

        Use only on paths the library created in this run.
        """
        try:
            return not dest.exists() and self._file_system.rename(
                self._path, dest._path
            )
        except Py4JJavaError:
            return False

    def remove(self) -> None:
        """Delete this file or directory. Use only on paths the library created in this run."""
        self._file_system.delete(self._path, True)

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def _take_over(self, temp_path) -> bool:
        if self._file_system.getUri().getScheme() == "file":
            # A local rename would overwrite an existing file, whereas a hard link fails.
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
                return True
        if not self.exists() and self._file_system.rename(temp_path, self._path):
            return True
        if not self.exists():
            raise OSError(f"Could not create {self}")
        return False

"""Basic file operations on any Hadoop-compatible file system accessible to the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def escape_glob(text: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class Files:
    """Hadoop FileSystem wrapper for any path Spark can read: local, ``hdfs://`` or object store."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def size_of_uri(self, uri: str) -> int:
        hadoop_path = self._path_class(getattr(self._jvm, "java.net.URI")(uri))
        return (
            hadoop_path.getFileSystem(self._settings)
            .getFileStatus(hadoop_path)
            .getLen()
        )

    def uri(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def glob(self, pattern: str) -> list[FileEntry]:
        """Return matches sorted by path, skipping hidden files as Spark's readers do."""
        fs, hadoop_path = self._resolve(pattern)
        entries = (
            FileEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def first_line(self, path: str, encoding: str) -> str | None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, encoding)
            return getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. Never overwrites an existing file."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Never overwrites an existing destination."""
        fs, hadoop_path = self._resolve(destination)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(source), hadoop_path
        ):
            raise FileExistsError(
                f"{destination} was written by another job in the meantime"
            )

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory. Intended for this application's scratch directories."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def staged(self, path: str) -> Iterator[str]:
        """Yield a sibling staging path and rename it to ``path`` only on success."""
        path = path.rstrip("/")
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
        yield staging_path
        self.move(staging_path, path)

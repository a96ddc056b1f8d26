"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is not found at the expected path."""


class Files:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths in a directory that match a glob pattern."""
        fs, hadoop_path = self.locate(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory) + f"/{pattern}"
        )
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def stamp(self, path: str) -> str:
        """Return a fingerprint of a file or directory (size and modification time) for change detection."""
        fs, hadoop_path = self.locate(path)
        size = fs.getContentSummary(hadoop_path).getLength()
        return f"{size}@{fs.getFileStatus(hadoop_path).getModificationTime()}"

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self.locate(directory)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.{uuid4().hex}"
        fs, hadoop_path = self.locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves identically on every node."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

"""Basic file operations on any file system that Spark is configured to access."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters, since Spark and Hadoop readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, in the format Spark uses for files."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self._rename(temp_path, self._child(name))

    def move(self, name: str, destination: "Folder", new_name: str) -> None:
        """Move a file or subfolder to another folder on the same file system."""
        destination.create()
        self._rename(self._child(name), destination._child(new_name))

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

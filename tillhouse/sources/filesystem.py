"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        if self.has(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.location}/{new_name}")


class TemporaryFolder(Folder):
    """A randomly named temporary directory. This is the only ``Folder`` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillhouse-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._new_path(self.location), True)

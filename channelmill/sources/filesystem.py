"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, _PATH_CLASS)(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_visible_files(self) -> bool:
        """Return whether this directory has non-hidden entries. Spark ignores names starting with ``_`` or ``.``."""
        return self.last_name("[^_.]*") is not None

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def highest_number(self) -> int | None:
        """Return the largest numeric entry name in this directory, or None if there is none."""
        return max((int(name) for name in self.names() if name.isdigit()), default=None)

    def visible_files(self) -> list[str]:
        """Recursively list the files Spark would read, as paths relative to this directory."""
        relative_paths = []
        for entry in self._files.globStatus(self._path.suffix("/[^_.]*")):
            name = entry.getPath().getName()
            subpaths = (
                [""]
                if entry.isFile()
                else Location(self._spark, entry.getPath().toString()).visible_files()
            )
            relative_paths += [f"{name}/{subpath}".rstrip("/") for subpath in subpaths]
        return relative_paths

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename this file or directory to an unused path, tolerating an identical concurrent rename."""
        target = Location(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        try:
            if self._files.rename(self._path, target._path):
                return
        except Py4JJavaError:
            if self.exists():
                raise
        if self.exists() or not target.exists():
            raise OSError(f"Could not move {self.uri} to {path}.")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists() and self._files.rename(temp_path, self._path)
        if not published:
            self._files.delete(temp_path, False)
        return published


class TempFolder(Location):
    """A temporary directory with a unique random name. This is the only ``Location`` that supports deletion."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

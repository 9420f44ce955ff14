"""Path operations backed by Spark's Hadoop FileSystem."""

import time
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def touch(self) -> None:
        """Create an empty file and its parent folders if the file doesn't exist."""
        self._filesystem.createNewFile(self._path)

    def age_seconds(self) -> float:
        """Return the age of the folder's newest file, since object stores have no modification time for folders."""
        mtimes_ms = [
            entry.getModificationTime()
            for entry in self._filesystem.listStatus(self._path)
            if entry.isFile()
        ]
        return time.time() - max(mtimes_ms, default=0) / 1000

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of all files under the folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield entry names matching a glob pattern in descending order, or nothing if the folder doesn't exist.

        The file system sorts the matches and names are fetched lazily, so callers can stop after the first few.
        """
        matches = self._filesystem.globStatus(self._path.suffix(f"/{pattern}")) or []
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return other.address().startswith(self.address())

    def address(self) -> str:
        """Return the fully qualified URI with a trailing slash."""
        return self._filesystem.makeQualified(self._path).toString().rstrip("/") + "/"

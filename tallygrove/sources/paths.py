"""File utilities for any file system that the Spark session can access."""

import re

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = _get_hadoop_path_class(spark)(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(
            spark,
            _get_hadoop_path_class(spark)(
                getattr(spark._jvm, "java.net.URI")(uri)
            ).toString(),
        )

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not know the session's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark SQL expects for a table location."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names of direct children that match a regex. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetching the paths as a single "{path,path}" string saves two JVM calls per entry.
        return re.findall(
            rf"/({pattern})[,}}]",
            getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths),
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str, temp_path: "SharedPath") -> None:
        """Create this file atomically by writing to ``temp_path`` and renaming it."""
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._path.getParent())
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"another writer has created {self}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")

"""Read and write small metadata files on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

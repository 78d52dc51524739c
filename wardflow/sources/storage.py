"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        unqualified_path = self._java("org.apache.hadoop.fs.Path")(path)
        self.file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.hadoop_path = self.file_system.makeQualified(unqualified_path)
        self.url = self.hadoop_path.toString()

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.url}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        return [
            status.getPath().toString()[len(self.url) + 1 :]
            for status in self._glob(pattern)
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.child(f".{uuid.uuid4().hex}.draft")
        target = self.child(name)
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self.file_system.rename(
            temp_file.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(target.url)

    def _glob(self, pattern: str):
        return self.file_system.globStatus(self.child(pattern).hadoop_path) or []

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

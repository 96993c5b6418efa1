"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use outside the JVM."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the location exists and is a file."""
        return self._files.isFile(self._root)

    def is_folder(self) -> bool:
        """Return whether the location exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if there is no such directory."""
        if not self.is_folder():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str | None:
        """Return the content of a small file in this directory, or None if it does not exist."""
        file_path = self._hadoop_path(self._root, name)
        if not self._files.exists(file_path):
            return None
        stream = self._files.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self._root, f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self._root, name)):
            raise OSError(f"could not create {self.path}/{name}")

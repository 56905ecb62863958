"""Hadoop file system operations that the DataFrame API does not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, for use outside the JVM."""
        return (
            self._files.makeQualified(self._new_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match `pattern`, in ascending order."""
        return sorted(self.glob_backwards(pattern))

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Yield the matching names in reverse order, fetching each lazily from the JVM."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._new_path(self.path(pattern))) or []
        for index in reversed(range(len(matches))):
            yield "/".join(matches[index].getPath().toString().split("/")[-depth:])

    def touch(self, name: str) -> None:
        """Atomically create an empty marker file."""
        self._files.create(self._new_path(self.path(name)), False).close()

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the application exits."""
        path = self._new_path(self.path(name))
        if self._files.exists(path):
            raise FileExistsError(self.path(name))
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return self.path(name)

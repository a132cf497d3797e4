"""Basic file operations on any Hadoop-compatible file system available to Spark."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def paths(self, pattern: str) -> list[str]:
        """Return all paths matching a glob pattern, in ascending order."""
        return [status.getPath().toString() for status in self._matching(pattern)]

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of all paths matching a glob pattern."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename, or None, without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename `source` to `target` unless `target` exists, and return whether it succeeded."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits."""
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []

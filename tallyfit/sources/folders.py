"""Directory operations on the file system Spark is configured to use."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._system.exists(self._path_class(self._path, name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path_class(self._path, name), False).close()

    def create_temporary(self) -> None:
        """Create this directory, failing if it exists, and mark it for deletion on exit."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def delete(self) -> None:
        """Delete this directory recursively."""
        self._system.delete(self._path, True)

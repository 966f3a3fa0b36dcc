"""Folder operations on any file system Spark is configured for: HDFS, object stores or local disk."""

import copy

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for operations the DataFrame API lacks. None of them deletes data.

    `location` is a fully qualified URI, matching the way Spark reports file paths.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.location = f"{self.location}/{name}"
        return child

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it doesn't exist."""
        path = self._path()
        if not self._file_system.exists(path):
            return []
        # Streaming tables accumulate thousands of folders; fetch the paths as one string to limit JVM round trips.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(path)
        )
        lines = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in lines.splitlines())

    def read_text(self, name: str) -> str | None:
        """Return the content of a small file in the folder, or None if it doesn't exist."""
        path = self._path(name)
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file in the folder."""
        temp_name = f"{name}.pending"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising OSError if the target already exists."""
        source = self._path(name)
        target = self._path(new_name)
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.location}")

    def _path(self, name: str = ""):
        return self._new_path(f"{self.location}/{name}")

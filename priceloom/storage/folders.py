"""File system operations that DataFrame readers and writers do not provide."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location on every node."""
        return self._files.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the :meth:`qualified` path as a percent-encoded URI."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. The file must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Folder") -> bool:
        """Rename this file unless ``target`` already exists, and return whether the rename succeeded."""
        return not target.exists() and self._files.rename(
            self._location, target._location
        )

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)

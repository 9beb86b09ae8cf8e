"""File operations using the Hadoop FileSystem API, which supports any path Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._locate("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def qualified(self, name: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def uri(self, name: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._locate(name)).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subfolder's sorted, non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        return self._file_system.getContentSummary(self._locate("")).getLength()

    def make(self, name: str = "") -> None:
        self._file_system.mkdirs(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(
                f"{self / new_name} exists; is another job writing here?"
            )
        if not self._file_system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, data: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._file_system.create(self._locate(temp_name), False)
        try:
            stream.write(data)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only use this for entries the caller created during this run."""
        if not name:
            raise ValueError("Only entries within the folder can be removed")
        self._file_system.delete(self._locate(name), True)

    def remove_on_exit(self, name: str) -> None:
        """Delete an entry when the application exits. Only use this for entries the caller created."""
        self._file_system.deleteOnExit(self._locate(name))

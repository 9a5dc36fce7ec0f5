"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop path, such as `s3a://bucket/warehouse` or `/data/warehouse`."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made = []

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def names(self, child: str = "") -> list[str]:
        """List non-hidden entries of this directory or `child`, sorted; empty if it is missing."""
        directory = self._at(child)
        if not self._fs.exists(directory):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(directory)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def has(self, child: str) -> bool:
        """Return whether the child file or directory exists."""
        return self._fs.exists(self._at(child))

    def size(self, child: str) -> int:
        """Return the total size of a child path in bytes."""
        return self._fs.getContentSummary(self._at(child)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> str:
        """Atomically create a small file and return its path.

        Raises `FileExistsError` instead of overwriting an existing file.
        """
        target_path = self._at(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        temp_dir = self._at(name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        self._made.append(temp_dir)
        return f"{self.path}/{name}"

    def remove_temporary_folders(self, keep: int) -> None:
        """Delete the temporary directories created by this instance, except the latest `keep`."""
        while len(self._made) > keep:
            self._fs.delete(self._made.pop(0), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

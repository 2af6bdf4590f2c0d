"""Basic file operations for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def full_path(self) -> str:
        """Return the fully qualified path. Fails if the path does not exist."""
        return self._files.getFileStatus(self._location).getPath().toString()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name``, using a rename so that it appears atomically."""
        if self.holds(name) or not self._files.rename(
            self._hadoop_path(source), self._child(name)
        ):
            raise FileExistsError(f"could not move {source} to {self.path}/{name}")

    def make_temporary(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits, and return its path."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

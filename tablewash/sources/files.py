"""Basic file operations for any file system that Spark can access.

Overwriting is intentionally unsupported, and only a loop's own scratch tables are ever deleted.
"""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def fingerprint(self) -> str:
        """Return a string that changes when files at this path are added or replaced."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

"""File utilities built on the Hadoop FileSystem API, supporting any location Spark can read."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def is_parquet(path: str) -> bool:
    """Return True if the file or directory name ends in ``.parquet``."""
    return path.rstrip("/").endswith(".parquet")


def plain_path(uri: str) -> str:
    """Normalize a file URI from a scan to the decoded form used by readers and file listings."""
    parts = urlparse(uri)
    return f"{parts.scheme}:{'//' if parts.netloc else ''}{parts.netloc}{unquote(parts.path)}"


class Location:
    """A file or directory on a local file system, distributed file system or object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return True if any URI points to this location or a path under it."""
        base_uri = urlparse(self._system.makeQualified(self._path).toUri().toString())
        return any(
            uri.netloc == base_uri.netloc
            and f"{uri.path}/".startswith(f"{base_uri.path}/")
            for uri in map(urlparse, uris)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths under this directory in descending name order.

        Paths are fetched lazily from the JVM, so stopping early avoids transferring the full list.
        """
        statuses = self._system.globStatus(self._new_path(self._path, pattern)) or []
        return (status.getPath().toString() for status in reversed(statuses))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a small file via a temp file and rename, so readers never see partial content."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path}")

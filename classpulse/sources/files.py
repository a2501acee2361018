"""File utilities for any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class AtomicFolder:
    """A directory whose new files and subdirectories are committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.has("")

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._at("")).getLength()

    def readable_path(self) -> str:
        """Return a path for streaming reads, which accept a single file only as a glob pattern."""
        if not self._files.isFile(self._at("")):
            return self.path
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}[{name[0]}]{name[1:]}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def subfolders(self, columns: list[str]) -> list[str]:
        """List the relative paths of the partition directories for the given partition columns."""
        matches = self._files.globStatus(
            self._at("/".join(f"{name}=*" for name in columns))
        )
        split_paths = (match.getPath().toString().split("/") for match in matches or ())
        return ["/".join(segments[-len(columns) :]) for segments in split_paths]

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        with self.adding(name) as staging_path:
            stream = self._files.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory without overwriting an existing destination."""
        if not self.has(new_name) and self._files.rename(
            self._at(name), self._at(new_name)
        ):
            return
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job.")
        raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only pass names generated and written by this run."""
        self._files.delete(self._at(name), True)

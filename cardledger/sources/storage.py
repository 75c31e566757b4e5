"""Directory and small-file operations on any Hadoop file system that Spark is configured for."""

import contextlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on the local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` within this directory."""
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        filesystem, path = self.child(pattern)._resolve()
        return bool(filesystem.globStatus(path))

    def empty_files(self, pattern: str) -> list[str]:
        """Return the paths of zero-byte files under this directory that match a glob pattern."""
        filesystem, path = self.child(pattern)._resolve()
        matches = filesystem.globStatus(path) or []
        return [
            status.getPath().toString()
            for status in matches
            if not status.getLen() and status.isFile()
        ]

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        (filesystem, source), (_, destination) = self._resolve(), target._resolve()
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_json(self, content: dict) -> None:
        """Atomically create a small JSON file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        filesystem, path = temp_file._resolve()
        with contextlib.closing(filesystem.create(path)) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        temp_file.move_to(self)

    def read_json(self) -> dict:
        """Read a small JSON file."""
        filesystem, path = self._resolve()
        with contextlib.closing(filesystem.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A randomly named temporary directory, deleted after its ``with`` block or on JVM exit."""

    def __init__(self, parent: Location):
        self.location = parent.child(f"cardledger-{uuid.uuid4().hex}")
        self._filesystem, self._path = self.location._resolve()
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_) -> None:
        self._filesystem.delete(self._path, True)

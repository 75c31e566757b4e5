"""Versioned Parquet tables, where each write is a full snapshot in a new directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardledger.sources.frames import conform_to_schema, empty_frame
from cardledger.sources.storage import Location

_VERSION_PREFIX = "version-"
_PUBLISH_MARKER = "_published.json"


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered snapshots. Reads return the latest published version.

    A version is published only after all its files are written, and is never modified or deleted.
    A job can therefore read the table while writing the next version, and an interrupted write
    leaves the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none is published."""
        version_dir = self._current()
        if version_dir is None:
            return empty_frame(self.spark, self.schema)
        return conform_to_schema(
            self.spark.read.schema(self.schema).parquet(version_dir.path), self.schema
        )

    def notes(self) -> dict | None:
        """Return the current version's metadata, or None if no version is published."""
        version_dir = self._current()
        return (
            None
            if version_dir is None
            else version_dir.child(_PUBLISH_MARKER).read_json()
        )

    def publish(self, df: DataFrame, **metadata: object) -> None:
        """Write ``df`` as a new version, committing the data and ``metadata`` atomically."""
        version_dir = self._version(max(self._numbers(), default=0) + 1)
        conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        ).parquet(version_dir.path)
        version_dir.child(_PUBLISH_MARKER).write_json(metadata)

    def _current(self) -> Location | None:
        newest_first = map(self._version, reversed(self._numbers()))
        return next(
            (
                version
                for version in newest_first
                if version.child(_PUBLISH_MARKER).exists()
            ),
            None,
        )

    def _numbers(self) -> list[int]:
        names = Location(self.spark, self.path).names()
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def _version(self, number: int) -> Location:
        return Location(self.spark, self.path).child(f"{_VERSION_PREFIX}{number:08d}")

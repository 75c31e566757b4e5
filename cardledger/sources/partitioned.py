"""Parquet tables partitioned by run, day or month."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.skew import lookup_join
from cardledger.sources.frames import (
    conform_to_schema,
    empty_frame,
    prune_partitions,
    isolated_writer,
)
from cardledger.sources.storage import Location, TemporaryFolder

_OUTGOING_DIR = "_outgoing"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain partitioned Parquet table that any Spark job can read. Use one writer at a time.

    Writes rebalance the data so that a small partition gets one file and a large one is spread
    across many tasks. Set ``clustered`` to skip this shuffle when each task already holds only a
    few partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table (empty before the first write). Filters on partitions prune files."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        return conform_to_schema(
            self.spark.read.schema(self.schema).parquet(self.path), self.schema
        )

    def read_settled(self) -> DataFrame:
        """Recover from any interrupted write, then read the table. For use by the writer only."""
        self._settle()
        return self.read()

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions in ``df``. For use by the writer only."""
        existing_df = self.read_settled()
        return (
            prune_partitions(existing_df, df, self.partition_by)
            if self.exists()
            else existing_df
        )

    def append(self, df: DataFrame, clustered: bool = False) -> int:
        """Append rows without modifying existing files, and return the number written."""
        return self._write(df, self.path, clustered)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], clustered: bool = False
    ) -> int:
        """Idempotently append the rows whose ``keys`` are not already in the table."""
        if not self.exists() or (existing_df := self.read_partitions_of(df)).isEmpty():
            return self.append(df, clustered)
        return self.append(
            lookup_join(df, existing_df.select(*keys), keys, "left_anti")
        )

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> int:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Spark's dynamic partition overwrite would delete the old files. This method archives them
        under ``_replaced``, which readers ignore, so an accidental retry can be rolled back. The
        table changes only after all new files are written, and then one partition at a time.
        """
        if not self.exists():
            return self.append(df, clustered)
        self._settle()
        table_dir = Location(self.spark, self.path)
        with TemporaryFolder(table_dir.child("_incoming")) as staging_dir:
            n_rows = self._write(df, staging_dir.path, clustered)
            for partition in _list_partitions(staging_dir, self.partition_by):
                if table_dir.child(partition).exists():
                    table_dir.child(partition).move_to(
                        table_dir.child(_OUTGOING_DIR).child(partition)
                    )
                staging_dir.child(partition).move_to(table_dir.child(partition))
        self._settle()
        return n_rows

    def _settle(self) -> None:
        """Archive replaced partitions, restoring any that an interrupted job never replaced."""
        table_dir = Location(self.spark, self.path)
        outgoing_dir = table_dir.child(_OUTGOING_DIR)
        if outgoing_dir.exists():
            for partition in _list_partitions(outgoing_dir, self.partition_by):
                if not table_dir.child(partition).exists():
                    outgoing_dir.child(partition).move_to(table_dir.child(partition))
            outgoing_dir.move_to(
                table_dir.child(f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}Z")
            )

    def _write(self, df: DataFrame, path: str, clustered: bool) -> int:
        df = conform_to_schema(df, self.schema)
        observation = Observation()
        if not clustered:
            df = df.hint("rebalance", *self.partition_by)
        writer = isolated_writer(df.observe(observation, F.count("*").alias("n_rows")))
        # Use zstd: IDs rarely repeat within a partition, and Snappy only compresses repeated data.
        writer.partitionBy(*self.partition_by).parquet(
            path, mode="append", compression="zstd"
        )
        return observation.get["n_rows"]


def _list_partitions(base_dir: Location, partition_cols: Sequence[str]) -> list[str]:
    """Return the relative paths of the leaf partition directories."""
    paths = [""]
    for column in partition_cols:
        entries = [
            (path, name) for path in paths for name in base_dir.child(path).names()
        ]
        paths = [
            f"{path}{name}/" for path, name in entries if name.startswith(f"{column}=")
        ]
    return paths

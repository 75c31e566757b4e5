"""Base class for tables that are updated incrementally from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardledger.sources.versioned import VersionedTable
from cardledger.streaming.runner import start_stream


class LiveTable(ABC):
    """A table stored in the same directory as its stream's checkpoint and optional journal."""

    inputs: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._table = VersionedTable(spark, f"{path}/table", self.schema)

    def follow(self, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that processes all data that arrived since the last call, then stops."""
        prepared_df = self.prepare(stream_df.select(*self.inputs))
        return start_stream(prepared_df, self._checkpoint, self.absorb)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._table.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations that use Spark's state store. A no-op by default."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the table. Must be idempotent and independent of batch order."""

"""Parquet-backed state for streams that must accept arbitrarily late data.

Without a watermark, Spark's state store would have to retain every row indefinitely. A journal
stores the rows in Parquet instead, and each micro-batch reads back only the days it affects.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.partitioned import PartitionedTable


class Journal:
    """An append-only table of rows with a ``day`` column. Replaying a batch appends duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = PartitionedTable(
            spark, path, f"{schema}, day date, month date", ["month"]
        )

    def add(self, df: DataFrame) -> list[date]:
        """Append rows and return their distinct days in ascending order."""
        observation = Observation()
        df = df.observe(observation, F.collect_set("day").alias("days"))
        df = df.withColumn("month", F.trunc("day", "month"))
        n_rows = self._table.append(df, clustered=True)
        return sorted(observation.get["days"]) if n_rows else []

    def on_days(self, days: list[date]) -> DataFrame:
        """Read the rows for the given days."""
        months = {day.replace(day=1) for day in days}
        return self._table.read().filter(
            F.col("month").isin(*months) & F.col("day").isin(days)
        )

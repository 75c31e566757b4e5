"""DataFrame helpers shared by table readers and writers."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match the schema. A missing column raises an error."""
    struct_type = StructType.fromDDL(schema)
    return df.select(*struct_type.names).to(struct_type)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def prune_partitions(
    table_df: DataFrame, batch_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter a scan to the partition values in ``batch_df``, so that no other files are read."""
    partition_values = batch_df.agg(*map(F.collect_set, partition_by)).first()
    for name, values in zip(partition_by, partition_values):
        table_df = table_df.filter(F.col(name).isin(values))
    return table_df


def isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own files.

    By default, all writes to a path share one staging directory. Files left there by a killed job
    would be committed along with those of its retry, producing duplicate rows.
    """
    return df.write.option("mapreduce.job.application.attempt.id", secrets.randbits(31))

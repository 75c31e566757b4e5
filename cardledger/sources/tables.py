"""Readers for the input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES = 256 << 30

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream.

    A backlog is processed in micro-batches of about ``max_batch_bytes``.
    """
    # The file source requires a directory or a glob. A glob also matches single-file tables.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(path_glob)

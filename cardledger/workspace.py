"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import contextlib
import functools
import tempfile
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from cardledger.sources.storage import Location, TemporaryFolder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new directory that is deleted when the application exits."""
    return _create_scratch_dir(spark).location.child(label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


@contextlib.contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, and delete the files on exit."""
    with _create_scratch_dir(rows.sparkSession) as scratch_dir:
        yield _write_and_read_back(rows, scratch_dir.child(label).path)


@contextlib.contextmanager
def successive(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result, then deletes the previous one."""
    with contextlib.ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows, label))

        yield materialize_iteration


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within a ``with`` block, have Spark delete each query's shuffle files as soon as it ends."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return checkpoint_dir or _local_temp_dir()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, get_shared_dir(spark)))


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="cardledger-")

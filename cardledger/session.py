"""SparkSession factory and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Capturing the call site of each column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # These jobs add no JARs to their session, and artifact isolation slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    builder = SparkSession.builder.appName("cardledger").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()

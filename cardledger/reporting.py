"""Warning reports for rows that a job rejected or skipped."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardledger.workspace import get_shared_dir

# Spark config key for the report directory. Jobs never delete reports.
REPORT_DIR_KEY = "spark.cardledger.reportDir"
PREVIEW_ROWS = 50


def write_warning_report(logger: logging.Logger, df: DataFrame, subject: str) -> str:
    """Write all rows to a new Parquet report, and log its row count, path and a preview.

    Returns the report path. If ``REPORT_DIR_KEY`` is not configured, the report is written to
    ``reports`` under the shared directory.
    """
    spark = df.sparkSession
    observation = Observation()
    report_dir = (
        spark.conf.get(REPORT_DIR_KEY, None) or f"{get_shared_dir(spark)}/reports"
    )
    name = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    path = f"{report_dir}/{subject.lower().replace(' ', '_')}/{name}"
    df.observe(observation, F.count("*").alias("n_rows")).write.parquet(path)
    preview = spark.read.schema(df.schema).parquet(path).take(PREVIEW_ROWS)
    for row in preview:
        details = ", ".join(
            f"{key}={_format_value(value)}" for key, value in row.asDict().items()
        )
        logger.warning("%s: %s", subject, details)
    if preview:
        logger.warning(
            "All %d of these are stored in %s", observation.get["n_rows"], path
        )
    return path


def _format_value(value: object) -> str:
    return repr(value) if isinstance(value, str) else str(value)

"""The append-only CSV price log: a directory of part files, each with a header."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators.snapshot import skip_empty_batch
from cardledger.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from cardledger.sources.frames import empty_frame, isolated_writer
from cardledger.sources.storage import Location

# CSV dialect: minimal quoting, embedded quotes doubled, surrounding whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Card names may contain line breaks, so part files are not splittable. Cap their size instead.
ROWS_PER_FILE = 2_000_000


def write_csv_log(snapshot: DataFrame, path: str) -> None:
    """Append a snapshot to the log, creating the log if needed. Empty snapshots write no files."""
    if skip_empty_batch(snapshot):
        return
    writer = isolated_writer(snapshot.select(*SNAPSHOT_COLUMNS)).mode("append")
    writer.options(**CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv_log(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read a log directory or file. Empty fields become null; malformed lines fail the read."""
    if missing_ok and not Location(spark, path).exists():
        return empty_frame(spark, SNAPSHOT_SCHEMA)
    reader = spark.read.schema(SNAPSHOT_SCHEMA).options(
        **CSV_OPTIONS, positiveInf="inf", negativeInf="-inf"
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)

"""The ledger: a price history table and a quarantine table for rejected records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.stamps import format_run_id, format_snapshot_timestamp
from cardledger.schemas import HISTORY_SCHEMA, QUARANTINE_SCHEMA
from cardledger.sources.frames import conform_to_schema
from cardledger.sources.partitioned import PartitionedTable
from cardledger.sources.storage import Location
from cardledger.sources.versioned import VersionedTable

UNKNOWN_RUN = "unknown"

# Unique key in both the history and the quarantine, for rows that have a record ID.
RECORD_KEY = ("source", "run_id", "record_id")

_MIGRATIONS_SCHEMA = "stamp string, checksum decimal(38, 0), source string"
_RUN_STATES_SCHEMA = "run_ts timestamp_ntz, manifest_body string, state string"


class Ledger:
    """History and quarantine tables in one directory, each readable and replaceable per run.

    In addition, ``migrations`` stores a checksum for each run migrated from a log, and
    ``run_states`` tracks the state of each run read from a landing directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.history = PartitionedTable(
            spark, f"{path}/history", HISTORY_SCHEMA, ["run_id"]
        )
        self.quarantine = PartitionedTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["source", "run_id"]
        )
        self.migrations = PartitionedTable(
            spark, f"{path}/migrations", _MIGRATIONS_SCHEMA, ["source"]
        )
        self.run_states = VersionedTable(
            spark, f"{path}/run_states", _RUN_STATES_SCHEMA
        )

    def runs(self) -> list[datetime]:
        """Return the sorted timestamps of stored runs, using only partition directory names."""
        dir_names = Location(self.history.spark, self.history.path).names()
        run_ids = [
            name.removeprefix("run_id=")
            for name in dir_names
            if name.startswith("run_id=")
        ]
        return sorted(
            datetime.fromisoformat(run_id).replace(tzinfo=None) for run_id in run_ids
        )


def to_history_rows(cards: DataFrame, run_ts: Column, source: str) -> DataFrame:
    """Conform cards with a numeric ``usd`` to the history schema, adding missing columns."""
    defaults = {
        "stamp": format_snapshot_timestamp(run_ts),
        "snapshot_ts": run_ts,
        "record_id": F.lit(None).cast("bigint"),
        "run_id": format_run_id(run_ts),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in cards.columns
    }
    return conform_to_schema(
        cards.withColumns({**missing, "source": F.lit(source)}), HISTORY_SCHEMA
    )


def to_quarantine_rows(
    rejected_df: DataFrame,
    run_ts: Column,
    source: str,
    reason: Column,
    raw_text: Column,
) -> DataFrame:
    """Convert rejected rows to the quarantine schema. ``run_ts`` may be null."""
    record_id = (
        F.col("record_id") if "record_id" in rejected_df.columns else F.lit(None)
    )
    return rejected_df.select(
        record_id.cast("bigint").alias("record_id"),
        run_ts.alias("run_ts"),
        reason.alias("reject_reason"),
        raw_text.alias("raw_text"),
        F.lit(source).alias("source"),
        F.coalesce(format_run_id(run_ts), F.lit(UNKNOWN_RUN)).alias("run_id"),
    )


def row_as_json(df: DataFrame) -> Column:
    """Serialize all columns of a typed row to JSON, for use as its quarantine ``raw_text``."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})

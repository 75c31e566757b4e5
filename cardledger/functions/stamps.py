"""Parsing and formatting of run timestamps.

Timestamps are timezone-naive and in UTC. Spark's pattern formatters convert through the session
time zone and would shift values that fall in a daylight-saving gap, so these functions rearrange
ISO strings instead.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format of the price log: dd/MM/yyyy, HH:mm:ss.
SNAPSHOT_TIMESTAMP_PATTERN = r"^99/99/(?!0000)9999, 99:99:[0-5]9\z".replace(
    "9", "[0-9]"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``timestamp`` is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_snapshot_timestamp(run_ts: Column) -> Column:
    """Format a run timestamp for the price log, such as ``31/08/2025, 08:00:00``."""
    iso = run_ts.cast("string")
    date = F.concat_ws("/", iso.substr(9, 2), iso.substr(6, 2), iso.substr(1, 4))
    return F.concat(date, F.lit(", "), iso.substr(12, 8))


def parse_stamp(stamp: Column) -> Column:
    """Parse a price log timestamp; return null unless it is valid and matches the exact format."""
    # Slicing bytes is much faster than slicing characters, and a well-formed timestamp is ASCII.
    stamp_bytes = stamp.cast("binary")
    dash = F.lit(b"-")
    date_parts = [
        stamp_bytes.substr(7, 4),
        dash,
        stamp_bytes.substr(4, 2),
        dash,
        stamp_bytes.substr(1, 2),
    ]
    iso = F.concat(*date_parts, stamp_bytes.substr(12, 9)).cast("string")
    return F.when(
        stamp.rlike(SNAPSHOT_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz")
    )


def format_run_id(run_ts: Column) -> Column:
    """Format a run timestamp as a path-safe run ID, such as ``20250831T080000Z``."""
    return F.concat(F.translate(run_ts.cast("string"), " -:", "T"), F.lit("Z"))


def parse_run_id(run_id: Column) -> Column:
    """Parse a run ID into a timestamp, or null if it is invalid."""
    iso = F.regexp_replace(
        run_id, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(.*)Z$", "$1-$2-$3 $4:$5:$6"
    )
    return iso.try_cast("timestamp_ntz")


def parse_run_id_date(run_id: Column) -> Column:
    """Parse the date part of a run ID, or return null if it is invalid."""
    parts = run_id.substr(1, 4), run_id.substr(5, 2), run_id.substr(7, 2)
    return F.concat_ws("-", *parts).try_cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.date_add(day, 6 - F.weekday(day))

"""Error rate of live search requests over sliding windows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.status import passes_only_200
from cardledger.streaming.journal import Journal
from cardledger.streaming.live_table import LiveTable

_REQUEST_SCHEMA = "request_id bigint, asked_at timestamp_ntz, http_status int"


class SearchErrorRates(LiveTable):
    """One row per 24-hour window, sliding every six hours. Duplicate responses are counted once."""

    inputs = ("request_id", "asked_at", "http_status")
    schema = "window_start timestamp_ntz, n_requests bigint, n_errors bigint, error_rate double"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._journal = Journal(spark, f"{path}/journal", _REQUEST_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        """Append responses to the journal and recompute the affected windows."""
        days = self._journal.add(
            batch_df.withColumn("day", F.col("asked_at").cast("date"))
        )
        if not days:
            return
        # A window containing a request starts on the same or the previous day, and ends a day later.
        start_days = _include_shifted_days(days, -1)
        is_affected = F.col("window_start").cast("date").isin(start_days)
        recomputed_df = (
            self._journal.on_days(_include_shifted_days(start_days, 1))
            .distinct()
            .groupBy(
                F.window("asked_at", "24 hours", "6 hours")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~passes_only_200(F.col("http_status"))).alias("n_errors"),
            )
            .withColumn("error_rate", F.col("n_errors") / F.col("n_requests"))
        )
        self._table.publish(
            self.read()
            .filter(~is_affected)
            .unionByName(recomputed_df.filter(is_affected))
        )


def _include_shifted_days(days: list[date], offset_days: int) -> list[date]:
    return sorted({*days, *(day + timedelta(days=offset_days) for day in days)})

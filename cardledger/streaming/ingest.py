"""Streaming version of the daily ingest job, with exactly-once writes to the ledger."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.jobs.feed_files import read_landed_runs
from cardledger.jobs.ingest import (
    RunReport,
    validate_records,
    ingest_to_ledger,
    split_history_and_quarantine,
)
from cardledger.operators.runs import (
    NO_FEED,
    NO_PRICES,
    OK,
    REJECTED,
    plan_runs,
    compute_run_outcomes,
)
from cardledger.sources.landing import FeedLayout, stream_manifests
from cardledger.sources.ledger import RECORD_KEY, Ledger
from cardledger.streaming.runner import start_stream
from cardledger.workspace import staged

logger = logging.getLogger(__name__)

INGESTED = "ingested"
PENDING = "pending"
FAILED = "failed"

# Maps a run's outcome to its persisted state. Any other outcome is a failed download.
_OUTCOME_TO_STATE = {
    OK: INGESTED,
    NO_FEED: PENDING,
    NO_PRICES: NO_PRICES,
    REJECTED: REJECTED,
}


def ingest_stream(
    records_df: DataFrame,
    fetch_runs_df: DataFrame,
    ledger: Ledger,
    checkpoint_dir: str,
    on_report: Callable[[RunReport], None] | None = None,
) -> StreamingQuery:
    """Append streamed records to the history or quarantine table under their run's timestamp.

    Writes are idempotent: each micro-batch appends only records not yet stored for their run. A
    feed can therefore arrive late or span several batches, and neither a lost checkpoint nor a
    batch job that ingested the same run creates duplicates. A run must be in ``fetch_runs_df`` by
    the time its records arrive. ``on_report`` is called with a report for each run in each batch.
    """
    planned_runs_df = plan_runs(fetch_runs_df)

    def process_batch(batch_df: DataFrame) -> None:
        with staged(
            validate_records(planned_runs_df, batch_df), "checked"
        ) as validated_df:
            valid_df, rejected_df = split_history_and_quarantine(validated_df)
            n_quarantined = ledger.quarantine.append_missing(rejected_df, RECORD_KEY)
            n_appended = ledger.history.append_missing(
                valid_df, RECORD_KEY, clustered=True
            )
            if on_report:
                outcomes_df = compute_run_outcomes(
                    planned_runs_df, validated_df, strict=False
                ).filter("n_records > 0")
                for outcome in sorted(outcomes_df.collect()):
                    on_report(RunReport(**outcome.asDict()))
        logger.info("Appended %d rows and quarantined %d", n_appended, n_quarantined)

    return start_stream(records_df, checkpoint_dir, process_batch)


def ingest_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: FeedLayout,
    ledger: Ledger,
    checkpoint_dir: str,
    on_report: Callable[[RunReport], None] = lambda report: None,
    strict: bool = False,
) -> StreamingQuery:
    """Ingest each run in a landing directory once both its manifest and its feed have arrived.

    Run states are tracked in the ledger's ``run_states`` table. A run whose feed is missing is
    marked pending rather than failed, and is retried on every start. ``on_report`` is called for
    each processed run that is not pending. If ``strict``, one invalid record rejects the whole run.
    Feeds should be delivered atomically, by renaming the file or directory.

    State is written after the history. A run interrupted between the two writes overwrites its own
    rows on retry.
    """
    run_states = ledger.run_states

    def get_runs_in_state(state: str) -> DataFrame:
        return run_states.read().filter(F.col("state") == state).drop("state")

    def ingest_runs(manifests_df: DataFrame, is_new_batch: bool) -> None:
        reports = ingest_to_ledger(
            *read_landed_runs(manifests_df, landing_dir, layout), ledger, strict=strict
        )
        completed_reports = [report for report in reports if report.outcome != NO_FEED]
        if is_new_batch or completed_reports:
            new_states = [
                (report.run_ts, _OUTCOME_TO_STATE.get(report.outcome, FAILED))
                for report in reports
            ]
            new_states = spark.createDataFrame(
                new_states, "run_ts timestamp_ntz, state string"
            )
            unchanged_df = run_states.read().join(manifests_df, "run_ts", "anti")
            run_states.publish(
                unchanged_df.unionByName(manifests_df.join(new_states, "run_ts"))
            )
        for report in completed_reports:
            on_report(report)

    def process_batch(manifests_df: DataFrame) -> None:
        with staged(
            manifests_df.distinct().join(get_runs_in_state(INGESTED), "run_ts", "anti"),
            "runs",
        ) as new_df:
            ingest_runs(new_df, is_new_batch=True)

    if not get_runs_in_state(PENDING).isEmpty():
        ingest_runs(get_runs_in_state(PENDING), is_new_batch=False)
    return start_stream(
        stream_manifests(spark, f"{landing_dir}/manifests"),
        checkpoint_dir,
        process_batch,
    )

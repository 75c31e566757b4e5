"""Daily ingestion job: resolve each run's feed, validate it, and write the priced cards."""

import contextlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.stamps import timestamp_literal
from cardledger.operators.manifests import DEFAULT_DATASET
from cardledger.operators.runs import (
    NO_PRICES,
    OK,
    filter_by_run,
    plan_runs,
    filter_planned_records,
    compute_run_outcomes,
)
from cardledger.operators.skew import is_clustered
from cardledger.operators.snapshot import project_snapshot
from cardledger.operators.validation import is_kept, is_rejected, validate_cards
from cardledger.schemas import CARD_COLUMNS
from cardledger.sources.csv_log import write_csv_log
from cardledger.sources.landing import assign_record_ids
from cardledger.sources.ledger import Ledger, to_history_rows, to_quarantine_rows
from cardledger.workspace import staged

logger = logging.getLogger(__name__)

FEED_SOURCE = "feed"

# Up to this many runs, writing one file per run per task does not create too many small files.
SMALL_RUN_COUNT = 16


@dataclass(frozen=True)
class RunReport:
    """Outcome of one run. The kept, unpriced and rejected counts sum to ``n_records``."""

    run_ts: datetime
    download_uri: str | None
    outcome: str
    n_records: int
    n_kept: int
    n_unpriced: int
    n_rejected: int
    n_rows: int

    @property
    def failed(self) -> bool:
        """Whether the run failed. A valid feed with no prices is not a failure."""
        return self.outcome not in (OK, NO_PRICES)


def ingest_snapshot(
    fetch_runs: DataFrame,
    records: DataFrame,
    log_path: str,
    run_ts: datetime | None = None,
    kind: str = DEFAULT_DATASET,
) -> list[RunReport]:
    """Append the run at ``run_ts``, or every run, to the CSV log.

    Each feed is fully validated before it is written. A single invalid record fails its run, which
    then writes nothing; other runs are unaffected. The log is append-only, so ingesting a run
    twice duplicates its rows.
    """
    with _validate_runs(fetch_runs, records, run_ts, kind, strict=True) as (
        validated_df,
        reports,
    ):
        cards_df = validated_df.filter(
            is_kept() & _is_successful_run(reports, "run_ts")
        )
        write_csv_log(project_snapshot(cards_df, F.col("run_ts")), log_path)
    _log_reports(reports)
    return reports


def ingest_to_ledger(
    fetch_runs: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    run_ts: datetime | None = None,
    kind: str = DEFAULT_DATASET,
    strict: bool = False,
) -> list[RunReport]:
    """Write the run at ``run_ts``, or every run, to the ledger and quarantine invalid records.

    If ``strict``, a run with any invalid record writes nothing to the history. Each run overwrites
    its own partitions, so the job is idempotent.
    """
    with _validate_runs(fetch_runs, records, run_ts, kind, strict) as (
        validated_df,
        reports,
    ):
        history_df, quarantine_df = split_history_and_quarantine(validated_df)
        if any(report.n_rejected for report in reports):
            ledger.quarantine.replace_partitions(quarantine_df)
        if n_runs := sum(report.outcome == OK for report in reports):
            successful_df = history_df.filter(
                _is_successful_run(reports, "snapshot_ts")
            )
            clustered = n_runs <= SMALL_RUN_COUNT or is_clustered(
                validated_df, "run_ts"
            )
            ledger.history.replace_partitions(successful_df, clustered)
    _log_reports(reports)
    return reports


def validate_records(planned_df: DataFrame, records: DataFrame) -> DataFrame:
    """Validate the planned runs' records, keeping the raw JSON only for rejected ones."""
    return validate_cards(filter_planned_records(planned_df, records)).select(
        *(name for name in ("record_id", "position") if name in records.columns),
        "run_ts",
        "verdict",
        *CARD_COLUMNS,
        "usd",
        F.when(is_rejected(), F.col("card_json")).alias("card_json"),
    )


def split_history_and_quarantine(
    validated_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split validated records into history rows and quarantine rows."""
    run_ts = F.col("run_ts")
    history_df = to_history_rows(validated_df.filter(is_kept()), run_ts, FEED_SOURCE)
    quarantine_df = to_quarantine_rows(
        validated_df.filter(is_rejected()),
        run_ts,
        FEED_SOURCE,
        F.col("verdict"),
        F.col("card_json"),
    )
    return history_df, quarantine_df


@contextlib.contextmanager
def _validate_runs(
    fetch_runs: DataFrame,
    records: DataFrame,
    run_ts: datetime | None,
    kind: str,
    strict: bool,
) -> Iterator[tuple[DataFrame, list[RunReport]]]:
    """Parse the records once for both the reports and the writes. Collects one row per run."""
    planned_df = plan_runs(filter_by_run(fetch_runs, run_ts), kind)
    with staged(
        validate_records(planned_df, filter_by_run(records, run_ts)), "checked"
    ) as validated_df:
        outcomes = compute_run_outcomes(planned_df, validated_df, strict).collect()
        if run_ts is not None and not outcomes:
            raise LookupError(f"There is no run at {run_ts}.")
        with_ids_df = (
            assign_record_ids(validated_df)
            if "position" in validated_df.columns
            else validated_df
        )
        yield with_ids_df, [RunReport(**row.asDict()) for row in sorted(outcomes)]


def _is_successful_run(reports: list[RunReport], run_column: str) -> Column:
    successful_runs = [
        timestamp_literal(report.run_ts) for report in reports if report.outcome == OK
    ]
    return F.col(run_column).isin(successful_runs)


def _log_reports(reports: list[RunReport]) -> None:
    for report in reports:
        logger.log(
            logging.ERROR if report.failed else logging.INFO,
            "Run %(run_ts)s: %(outcome)s, %(n_rows)d rows written "
            "(%(n_kept)d kept, %(n_unpriced)d unpriced, %(n_rejected)d rejected)",
            vars(report),
        )

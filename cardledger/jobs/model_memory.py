"""Incremental state for daily retraining, so that a new feed doesn't require a full history scan."""

import contextlib
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.stamps import format_run_id, timestamp_literal
from cardledger.models.features import (
    HORIZON_DAYS,
    LOOKBACK_PRICES,
    compute_card_signals,
    with_novelty,
)
from cardledger.models.forecaster import Trainer
from cardledger.operators.series import (
    card_day_window,
    filter_valid_timestamps,
    repartition_by_card,
    filter_complete_rows,
    filter_positive_prices,
)
from cardledger.operators.snapshot import append_history
from cardledger.sources.ledger import Ledger
from cardledger.sources.versioned import VersionedTable
from cardledger.workspace import staged

# A feed may arrive this many days late before the state has to be rebuilt from the full history.
LATE_ARRIVAL_DAYS = 10

_CLOSES_SCHEMA = "card_id string, day date, snapshot_ts timestamp_ntz, usd double"
_EMPTY_STATE = {"runs": [], "whole_from": "", "sums": {}}


class TrainingStateStore:
    """Stores per-day training sums and the daily prices needed to compute recent signals.

    All prices from recent weeks are retained, plus each card's first price and the last
    ``LOOKBACK_PRICES`` of its older ones. Recent signals computed from them match a full recompute.
    """

    def __init__(
        self,
        path: str,
        ledger: Ledger,
        older_log_df: DataFrame | None,
        days_needed: int,
    ):
        self._table = VersionedTable(ledger.history.spark, path, _CLOSES_SCHEMA)
        self._ledger = ledger
        self._older = older_log_df
        self._days_needed = days_needed

    @contextlib.contextmanager
    def knowing(self, runs: Sequence[datetime]) -> Iterator[tuple[DataFrame, Trainer]]:
        """Yield the signals and trainer as if the ledger contained only ``runs``.

        The signals start at least ``days_needed`` before the earliest run not yet in the state.
        The updated state is committed only if the ``with`` block succeeds.
        """
        state, runs_by_key = self._table.notes() or _EMPTY_STATE, {
            run.isoformat(): run for run in runs
        }
        new_runs = [run for key, run in runs_by_key.items() if key not in state["runs"]]
        earliest_day = min(new_runs, default=min(runs)).date()
        since = earliest_day - timedelta(days=self._days_needed)
        # A new price affects the signals from its day onward, and the label from a week earlier.
        stale_from = earliest_day - timedelta(days=HORIZON_DAYS)
        is_incremental = set() < set(state["runs"]) <= set(runs_by_key) and state[
            "whole_from"
        ] <= str(since)
        if not is_incremental:
            state, new_runs, since, stale_from = _EMPTY_STATE, runs, date.min, date.min
        retention = timedelta(days=self._days_needed + LATE_ARRIVAL_DAYS)
        complete_from = max(state["whole_from"], str(max(runs).date() - retention))
        closes_df = _flag_needed_prices(
            self._closes(new_runs, from_scratch=not is_incremental),
            date.fromisoformat(complete_from),
        )
        with staged(_compute_signals_since(closes_df, since), "signals") as staged_df:
            first_day = staged_df.agg(F.min("day")).first()[0] or earliest_day
            signals_df = with_novelty(
                staged_df.drop("snapshot_ts", "needed"), first_day
            )
            signals_df = _filter_from_day(signals_df, since)
            delta_trainer = Trainer.of(_filter_from_day(signals_df, stale_from))
            trainer = Trainer({**state["sums"], **delta_trainer.sums_by_day})
            yield signals_df, trainer
            state = {
                "runs": sorted(runs_by_key),
                "whole_from": complete_from,
                "sums": trainer.sums_by_day,
            }
            self._table.publish(staged_df.filter("needed"), **state)

    def _closes(self, runs: Sequence[datetime], from_scratch: bool) -> DataFrame:
        run_ids = [format_run_id(timestamp_literal(run)) for run in runs]
        log_df = self._ledger.history.read().filter(F.col("run_id").isin(run_ids))
        if from_scratch and self._older is not None:
            log_df = append_history(self._older, log_df)
        prices_df = filter_valid_timestamps(
            filter_positive_prices(filter_complete_rows(log_df, "card_id"))
        )
        prices_df = prices_df.select("card_id", "day", "snapshot_ts", "usd")
        if not from_scratch:
            prices_df = prices_df.unionByName(self._table.read())
        close = F.max(F.struct("snapshot_ts", "usd")).alias("close")
        by_card_day = repartition_by_card(prices_df).groupBy("card_id", "day")
        return by_card_day.agg(close).select("card_id", "day", "close.*")


def _filter_from_day(df: DataFrame, day: date) -> DataFrame:
    return df if day == date.min else df.filter(F.col("day") >= day)


def _flag_needed_prices(closes_df: DataFrame, complete_from: date) -> DataFrame:
    """Flag as ``needed`` the prices required to compute signals from ``complete_from`` onward."""
    is_recent = F.coalesce(
        F.lead("day", LOOKBACK_PRICES).over(card_day_window()) >= complete_from,
        F.lit(True),
    )
    is_first = F.row_number().over(card_day_window()) == 1
    return closes_df.withColumn("needed", is_recent | is_first)


def _compute_signals_since(closes_df: DataFrame, day: date) -> DataFrame:
    """Return prices from ``day`` onward with signals, and earlier ``needed`` ones with null signals."""
    signals_df = compute_card_signals(closes_df)
    if day == date.min:
        return signals_df
    is_recent = F.col("day") >= day
    signal_columns = [
        name for name in signals_df.columns if name not in closes_df.columns
    ]
    masked_columns = {name: F.when(is_recent, F.col(name)) for name in signal_columns}
    return signals_df.filter(is_recent | F.col("needed")).withColumns(masked_columns)

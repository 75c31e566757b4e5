"""Daily retraining cycle: fit a challenger, promote it only if it beats the champion, and forecast."""

import dataclasses
import functools
import itertools
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.jobs.model_memory import TrainingStateStore
from cardledger.models.features import HORIZON_DAYS, is_label_known_by
from cardledger.models.forecaster import Forecaster, Trainer, naive_baseline_error
from cardledger.sources.ledger import Ledger
from cardledger.sources.partitioned import PartitionedTable
from cardledger.sources.storage import Location

logger = logging.getLogger(__name__)

# Models are compared on the labels from this many most recent days, which neither was trained on.
HOLDOUT_DAYS = 7

# Number of cycles published per write when processing a backlog.
CYCLES_PER_WRITE = 10

_FORECASTS_SCHEMA = """
    day date, card_id string, usd double, predicted_usd double, low_usd double, high_usd double,
    model_day date, promoted boolean, challenger_log_mae double, champion_log_mae double,
    as_of date"""
_DECISION_FILE_FORMAT = "%Y%m%dT%H%M%S.%fZ.json"


class ForecastStore:
    """A directory with the published ``forecasts`` and one file per feed under ``decisions``.

    A decision records the active model and the error metrics behind its promotion or retention.
    It is written after the day's forecasts, so an interrupted cycle is simply rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.forecasts = PartitionedTable(
            spark, f"{path}/forecasts", _FORECASTS_SCHEMA, ["day"]
        )
        self._decisions = Location(spark, f"{path}/decisions")

    def finished_runs(self) -> list[datetime]:
        """Return the runs with a completed cycle, in processing order."""
        return [
            datetime.strptime(name.partition("-")[2], _DECISION_FILE_FORMAT)
            for name in self._names()
        ]

    def last_decision(self) -> dict | None:
        """Return the decision from the latest completed cycle, if any."""
        file_names = self._names()
        return self._decisions.child(file_names[-1]).read_json() if file_names else None

    def catch_up(
        self,
        signals_df: DataFrame,
        runs: Iterable[datetime],
        trainer: Trainer | None = None,
    ) -> None:
        """Run a cycle for each unprocessed run, in the given order.

        A cycle runs ``as_of`` the latest feed day seen so far and uses no later data. It publishes
        the forecasts for its own run's day, overwriting any from another run on that day.
        """
        completed_runs = self.finished_runs()
        pending_runs = [run for run in runs if run not in completed_runs]
        if not pending_runs:
            return
        decision = self.last_decision() or {"as_of": "", "model": {}, "model_day": None}
        trainer = trainer or Trainer.of(signals_df)
        for cycles in itertools.batched(
            enumerate(pending_runs, len(completed_runs)), CYCLES_PER_WRITE
        ):
            decisions, forecasts = {}, {}
            for cycle_index, run in cycles:
                decision = _decide_promotion(trainer, signals_df, run, decision)
                decisions[f"{cycle_index:08d}-{run:{_DECISION_FILE_FORMAT}}"] = decision
                forecasts[run.date()] = _build_forecasts(
                    signals_df, run.date(), decision
                )
            self.forecasts.replace_partitions(
                functools.reduce(DataFrame.union, forecasts.values())
            )
            for file_name, cycle_decision in decisions.items():
                self._decisions.child(file_name).write_json(cycle_decision)
                logger.info("Model cycle: %s", cycle_decision)

    def _names(self) -> list[str]:
        return [name for name in self._decisions.names() if name.endswith(".json")]


def retrain_on_ledger(
    ledger: Ledger,
    path: str,
    older_log_df: DataFrame | None = None,
    landed_at: Mapping[datetime, datetime] | None = None,
) -> ForecastStore:
    """Run a cycle for each new run in ``ledger``, using prior runs and ``older_log_df`` if given.

    New runs are processed in ``landed_at`` order, falling back to their run timestamps, so
    processing a backlog matches running the job after each feed. Without new runs, no data is read.
    """
    forecast_store = ForecastStore(ledger.history.spark, path)
    state_store = TrainingStateStore(
        f"{path}/memory", ledger, older_log_df, HOLDOUT_DAYS + HORIZON_DAYS
    )
    known_runs = forecast_store.finished_runs()
    pending_runs = [run for run in ledger.runs() if run not in known_runs]
    pending_runs.sort(key=lambda run: (landed_at or {}).get(run, run))
    for batch in _batch_runs(pending_runs, known_runs):
        known_runs = [*known_runs, *batch]
        with state_store.knowing(known_runs) as (signals_df, trainer):
            forecast_store.catch_up(signals_df, batch, trainer)
    return forecast_store


def _batch_runs(
    runs: Sequence[datetime], known_runs: Sequence[datetime]
) -> Iterator[list[datetime]]:
    """Batch runs that can share signals, since a run on a new day leaves earlier signals unchanged."""
    batch = []
    latest_run = max(known_runs, default=datetime.min)
    for run in runs:
        if batch and run.date() <= latest_run.date():
            yield batch
            batch = []
        batch.append(run)
        latest_run = max(latest_run, run)
    if batch:
        yield batch


def _build_forecasts(signals_df: DataFrame, day: date, decision: dict) -> DataFrame:
    decision_columns = ["promoted", "challenger_log_mae", "champion_log_mae"]
    return (
        Forecaster(**decision["model"])
        .forecast(signals_df.filter(F.col("day") == day))
        .withColumns(
            {
                name: F.lit(decision[name]).cast("date")
                for name in ("model_day", "as_of")
            }
        )
        .withColumns({name: F.lit(decision[name]) for name in decision_columns})
    )


def _decide_promotion(
    trainer: Trainer, signals_df: DataFrame, run_ts: datetime, previous_decision: dict
) -> dict:
    as_of = date.fromisoformat(max(str(run_ts.date()), previous_decision["as_of"]))
    train_cutoff = as_of - timedelta(days=HOLDOUT_DAYS)
    champion = Forecaster(**previous_decision["model"])
    challenger = trainer.fit(train_cutoff)
    holdout_df = signals_df.filter(
        is_label_known_by(as_of) & ~is_label_known_by(train_cutoff)
    )
    metrics_df = holdout_df.agg(
        challenger.mean_error().alias("challenger_log_mae"),
        champion.mean_error().alias("champion_log_mae"),
        naive_baseline_error().alias("no_change_log_mae"),
        challenger.range_ends().alias("range_ends"),
    )
    metrics = metrics_df.first().asDict()
    interval_bounds = metrics.pop("range_ends")
    promoted = (
        interval_bounds is not None
        and metrics["challenger_log_mae"] < metrics["champion_log_mae"]
    )
    return {
        "run_ts": run_ts.isoformat(),
        "as_of": as_of.isoformat(),
        "promoted": promoted,
        **metrics,
        "model_day": as_of.isoformat() if promoted else previous_decision["model_day"],
        "model": dataclasses.asdict(
            challenger.with_range(interval_bounds) if promoted else champion
        ),
    }

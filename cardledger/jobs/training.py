"""Train a model, save it, and evaluate the reloaded copy on held-out days.

Each job writes ``model.json`` and its evaluation metrics, ``quality.json``, to a new directory.
"""

import dataclasses
import logging
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.models.features import compute_card_signals, with_novelty
from cardledger.models.forecaster import evaluate_forecasts, train_forecaster
from cardledger.models.rises import evaluate_rise_predictions, train_rise_model
from cardledger.operators.series import daily_prices, get_date_range
from cardledger.sources.storage import Location
from cardledger.workspace import materialize

logger = logging.getLogger(__name__)

TEST_DAYS = 28

Model = TypeVar("Model")


def train_and_forecast(
    log_df: DataFrame, path: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Train the forecaster with the last ``test_days`` held out, and forecast from the cutoff on."""
    model_dir = Location(log_df.sparkSession, path)
    signals_df, cutoff = _prepare_signals_and_cutoff(log_df, test_days)
    model = _load_saved_model(train_forecaster(signals_df, cutoff), model_dir)
    forecasts_df = model.forecast(signals_df.filter(F.col("day") >= cutoff))
    _report_metrics(evaluate_forecasts(forecasts_df), model_dir)
    return forecasts_df.select(
        "card_id", "day", "usd", "actual_usd", "predicted_usd", "low_usd", "high_usd"
    )


def train_and_predict_rises(
    log_df: DataFrame, path: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Train the rise model with the last ``test_days`` held out, and predict from the cutoff on."""
    model_dir = Location(log_df.sparkSession, path)
    signals_df, cutoff = _prepare_signals_and_cutoff(log_df, test_days)
    model = _load_saved_model(train_rise_model(signals_df, cutoff), model_dir)
    predictions_df = model.predict(signals_df.filter(F.col("day") >= cutoff))
    _report_metrics(evaluate_rise_predictions(predictions_df), model_dir)
    return predictions_df.select("card_id", "day", "rose", "rise_probability")


def _prepare_signals_and_cutoff(
    log_df: DataFrame, test_days: int
) -> tuple[DataFrame, date]:
    signals_df = materialize(compute_card_signals(daily_prices(log_df)), "signals")
    first_day, last_day = get_date_range(signals_df)
    return with_novelty(signals_df, first_day), last_day - timedelta(days=test_days)


def _load_saved_model(model: Model, model_dir: Location) -> Model:
    model_file = model_dir.child("model.json")
    model_file.write_json(dataclasses.asdict(model))
    return type(model)(**model_file.read_json())


def _report_metrics(metrics: dict, model_dir: Location) -> None:
    model_dir.child("quality.json").write_json(metrics)
    logger.info("Saved a model to %s. On unseen days: %s", model_dir.path, metrics)

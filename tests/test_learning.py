"""Tests that trained models are accurate on holdout data and free of data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.jobs.retraining import ForecastStore, retrain_on_ledger
from cardledger.models.appraisal import evaluate_price_estimates, estimate_prices
from cardledger.models.features import compute_price_signals
from cardledger.models.forecaster import Forecaster, train_forecaster
from cardledger.models.rises import evaluate_rise_predictions, train_rise_model
from cardledger.operators.series import daily_prices, filter_valid_timestamps
from cardledger.plans import modelling
from cardledger.plans.common_sql import daily, number
from cardledger.sources.ledger import to_history_rows
from cardledger.sources.tables import read_table
from cardledger.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_file_mtimes,
    day,
    create_df,
    make_log_row,
    make_timestamp,
)

HOLDOUT_SQL = f"""
WITH {daily()}
SELECT a.card_id, a.day, a.usd, b.usd AS actual_usd
FROM daily a LEFT JOIN daily b ON a.card_id = b.card_id AND b.day = a.day + 7
WHERE a.day >= (SELECT max(day) - 28 FROM daily)
"""

CARD_PRICES_SQL = f"""
SELECT card_id, max(usd) FILTER (isfinite(usd) AND usd > 0) AS actual_usd
FROM (SELECT card_id, {number("prices.usd")} AS usd FROM card_catalog)
WHERE card_id IS NOT NULL GROUP BY card_id
"""


def mean_absolute_log_error(estimates, actuals):
    return np.abs(np.log(estimates / actuals)).mean()


def generate_drifting_prices(n_days, turn_on=math.inf):
    """Generate noisy daily prices with a constant per-card drift that reverses after day ``turn_on``."""
    rng = random.Random(10)
    drifts = {f"c{i}": rng.uniform(-0.01, 0.01) for i in range(40)}
    return [
        (
            card_id,
            day(n),
            math.exp(drift * min(n, 2 * turn_on - n) + rng.gauss(0, 0.005)),
        )
        for n in range(n_days)
        for card_id, drift in drifts.items()
    ]


def signals_of(spark, prices):
    prices_df = create_df(spark, "card_id string, day date, usd double", prices)
    return materialize(compute_price_signals(prices_df, day(0)), "signals")


def test_forecasts_beat_naive_baseline_with_calibrated_intervals(spark, data_dir):
    result_df = modelling.forecast_week_ahead_prices(spark, data_dir)
    assert_matches_sql(
        result_df.select("card_id", "day", "usd", "actual_usd"), data_dir, HOLDOUT_SQL
    )
    pdf = result_df.toPandas()
    assert pdf.eval("0 < low_usd <= predicted_usd <= high_usd < inf").all()
    pdf = pdf.dropna()
    baseline_error = mean_absolute_log_error(pdf.usd, pdf.actual_usd)
    assert (
        mean_absolute_log_error(pdf.predicted_usd, pdf.actual_usd)
        < 0.9 * baseline_error
    )
    assert 0.7 < pdf.actual_usd.between(pdf.low_usd, pdf.high_usd).mean() < 0.9


def test_rise_model_meets_auc_threshold(spark, data_dir):
    result_df = modelling.predict_price_rises(spark, data_dir)
    labels_sql = f"SELECT card_id, day, actual_usd > usd AS rose FROM ({HOLDOUT_SQL})"
    assert_matches_sql(result_df.drop("rise_probability"), data_dir, labels_sql)
    rows = result_df.collect()
    assert all(0 <= row.rise_probability <= 1 for row in rows)
    positive_scores = [row.rise_probability for row in rows if row.rose]
    negative_scores = sorted(row.rise_probability for row in rows if row.rose is False)
    ranks = [
        np.searchsorted(negative_scores, positive_scores, side)
        for side in ("left", "right")
    ]
    auc = np.mean(ranks) / len(negative_scores)
    assert auc > 0.75
    assert evaluate_rise_predictions(result_df)["auc"] == pytest.approx(auc, abs=1e-3)


def test_future_prices_do_not_leak_into_models_or_forecasts(spark):
    def forecast_on_day_30(prices):
        signals_df = signals_of(spark, prices)
        cutoff_df = signals_df.where(F.col("day") == day(30))
        cutoff_df = train_forecaster(signals_df, day(30)).forecast(cutoff_df)
        cutoff_df = train_rise_model(signals_df, day(30)).predict(cutoff_df)
        predictions_df = cutoff_df.orderBy("card_id").select(
            "predicted_usd", "high_usd", "rise_probability"
        )
        return np.array(predictions_df.collect())

    past_only = generate_drifting_prices(31)
    with_future = generate_drifting_prices(50, turn_on=30)
    assert forecast_on_day_30(with_future) == pytest.approx(
        forecast_on_day_30(past_only), rel=1e-4
    )


def test_models_return_neutral_predictions_without_training_data(spark):
    signals_df = signals_of(spark, [("a", day(0), 2.0)])
    scored_df = train_forecaster(signals_df, day(0)).forecast(signals_df)
    scored_df = train_rise_model(signals_df, day(0)).predict(scored_df)
    assert_rows_equal(
        scored_df.select("predicted_usd", "rise_probability"), [(2.0, 0.5)]
    )


def test_forecast_ignores_price_outlier(spark):
    signals_df = signals_of(
        spark, [("a", day(n), usd) for n, usd in enumerate([2.0, 2.0, 200.0])]
    )
    forecasts_df = train_forecaster(signals_df, day(0)).forecast(signals_df)
    assert_rows_equal(forecasts_df.select("predicted_usd"), [(2.0,)] * 3)


def test_price_estimates_beat_median_baseline(spark, data_dir):
    result_df = modelling.estimate_unpriced_cards(spark, data_dir)
    assert_matches_sql(result_df.drop("estimated_usd"), data_dir, CARD_PRICES_SQL)
    pdf = result_df.toPandas().dropna()
    baseline_error = mean_absolute_log_error(pdf.actual_usd.median(), pdf.actual_usd)
    assert (
        mean_absolute_log_error(pdf.estimated_usd, pdf.actual_usd)
        < 0.6 * baseline_error
    )


def test_price_estimates_cover_all_cards_without_target_leakage(spark, odd_dir):
    catalog_df = read_table(spark, odd_dir, "card_catalog")
    assert_matches_sql(
        estimate_prices(catalog_df).drop("estimated_usd"), odd_dir, CARD_PRICES_SQL
    )
    inflated_prices = F.col("prices").withField("usd", F.lit("1e9"))
    prices = F.when(F.col("card_id") == "c1", inflated_prices).otherwise(
        F.col("prices")
    )
    modified_df = catalog_df.withColumn("prices", prices)
    before, after = (
        dict(estimate_prices(df).drop("actual_usd").collect())
        for df in (catalog_df, modified_df)
    )
    assert all(0 < usd < math.inf for usd in before.values())
    assert after["c1"] == pytest.approx(before["c1"], rel=1e-12)
    assert after != pytest.approx(before)


def test_price_estimates_capture_high_cardinality_type_line_effects(spark):
    rng = random.Random(3)
    effects = [rng.gauss(0, 1) for _ in range(1000)]
    prices = [
        (n, n % 1000, math.exp(effects[n % 1000] + rng.gauss(0, 0.1)))
        for n in range(20_000)
    ]
    cards = [
        {
            "card_id": f"c{n}",
            "type_line": f"Type {type_id}",
            "prices": {"usd": str(usd)},
        }
        for n, type_id, usd in prices
    ]
    metrics = evaluate_price_estimates(
        estimate_prices(create_df(spark, "card_catalog", cards))
    )
    assert metrics["log_mae"] < 0.25 * metrics["median_log_mae"]


def test_retraining_promotes_only_better_models_and_is_idempotent(spark, tmp_path):
    # The drifts are stable again by day 70, but that model's training data includes the reversal.
    signals_df = signals_of(spark, generate_drifting_prices(71, turn_on=30))
    store = ForecastStore(spark, str(tmp_path))
    store.catch_up(signals_df, [make_timestamp(3), make_timestamp(30)])
    mtimes_before = get_data_file_mtimes(tmp_path)
    ForecastStore(spark, str(tmp_path)).catch_up(
        signals_df, [make_timestamp(3), make_timestamp(30), make_timestamp(70)]
    )
    store.catch_up(signals_df, [make_timestamp(70, hour=20)])
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    decision = store.last_decision()
    assert decision["run_ts"] == make_timestamp(70, hour=20).isoformat()
    assert decision["challenger_log_mae"] > decision["champion_log_mae"]
    assert_rows_equal(
        store.forecasts.read().groupBy("day", "promoted", "model_day").count(),
        [
            (day(3), False, None, 40),
            (day(30), True, day(30), 40),
            (day(70), False, day(30), 40),
        ],
    )


def test_forecasts_cover_every_ingested_day(spark, odd_dir):
    rows = modelling.retrain_and_score_daily(spark, odd_dir).collect()
    assert {row.day for row in rows} == {day(n) for n in (6, 44, 45, 46, 50)}
    assert len({(row.day, row.card_id) for row in rows}) == len(rows)
    assert all(
        0 < row.low_usd <= row.predicted_usd <= row.high_usd < math.inf for row in rows
    )


def test_replay_matches_incremental_retraining(spark, tmp_path, ledger):
    prices = [
        (card_id, (date - day(0)).days, usd)
        for card_id, date, usd in generate_drifting_prices(84)
    ]
    # One card has a gap longer than the retained lookback window, and another is listed late.
    missing = {("c0", n) for n in range(36, 82)} | {("c1", n) for n in range(10)}
    rows = [
        make_log_row(card_id, n, usd)
        for card_id, n, usd in prices
        if (card_id, n) not in missing
    ]
    log_df = materialize(
        filter_valid_timestamps(create_df(spark, "price_log", rows)), "log"
    )
    historical_df = log_df.where(F.col("day") < day(80)).drop("day", "snapshot_ts")
    arrival_order = [80, 82, 81, 83]
    for n in arrival_order:
        feed_df = to_history_rows(
            log_df.where(F.col("day") == day(n)), F.col("snapshot_ts"), "feed"
        )
        ledger.history.append(feed_df)
        # The historical log must not be read again after the first run.
        unreadable_df = historical_df.withColumn(
            "usd", F.raise_error(F.lit("read")).cast("double")
        )
        live_store = retrain_on_ledger(
            ledger, str(tmp_path / "live"), unreadable_df if n > 80 else historical_df
        )
    landed_at = {
        make_timestamp(n): make_timestamp(90 + position)
        for position, n in enumerate(arrival_order)
    }
    replay_store = retrain_on_ledger(
        ledger, str(tmp_path / "replay"), historical_df, landed_at
    )
    assert live_store.finished_runs() == replay_store.finished_runs() == list(landed_at)
    assert_rows_equal(
        live_store.forecasts.read(), replay_store.forecasts.read().collect()
    )
    cycles_df = live_store.forecasts.read().select("day", "as_of").distinct()
    assert_rows_equal(
        cycles_df, [(day(n), day(max(n, 82) if n > 80 else n)) for n in arrival_order]
    )

    recomputed_signals_df = compute_price_signals(daily_prices(log_df), day(0)).where(
        F.col("day") == day(83)
    )
    expected_df = Forecaster(**live_store.last_decision()["model"]).forecast(
        recomputed_signals_df
    )
    latest_df = live_store.forecasts.read().where(F.col("day") == day(83))
    assert_rows_equal(
        latest_df.select("card_id", "high_usd"),
        expected_df["card_id", "high_usd"].collect(),
    )

    mtimes_before = get_data_file_mtimes(tmp_path)
    retrain_on_ledger(ledger, str(tmp_path / "live"), unreadable_df)
    assert get_data_file_mtimes(tmp_path) == mtimes_before

"""Tests for broadcast behavior, shuffle volume, skew handling and output file counts."""

import uuid

from pyspark.sql import functions as F

from cardledger.jobs.compaction import compact_by_day
from cardledger.jobs.history import migrate_log
from cardledger.jobs.model_memory import TrainingStateStore
from cardledger.operators import series, skew, versions
from cardledger.operators.catalog import feed_positions
from cardledger.operators.validation import parse_cards_leniently
from cardledger.plans.modelling import forecast_features
from cardledger.sources.tables import read_table
from cardledger.streaming.price_alerts import PriceAlerts
from tests.support import (
    assert_rows_equal,
    card_json,
    make_feed_rows,
    create_df,
    append_input_file,
    make_log_row,
    get_physical_plan,
    settings,
    measure_shuffle_write,
)


def generate_card_ids(n_cards):
    return [str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(n_cards)]


def test_parsed_feeds_above_threshold_are_not_broadcast(spark, tmp_path):
    file_path = append_input_file(
        tmp_path,
        "feed_records",
        make_feed_rows(0, map(card_json, generate_card_ids(2000))),
    )
    records_df = read_table(spark, str(tmp_path), "feed_records")
    cards_df = parse_cards_leniently(records_df).select("card_id", "record_id")
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(file_path.stat().st_size // 10)},
    ):
        assert "BuildLeft" not in get_physical_plan(feed_positions(records_df))
        assert "Broadcast" not in get_physical_plan(
            cards_df.join(records_df, "record_id")
        )


def generate_daily_log(n_cards=1000, n_days=28):
    card_ids = generate_card_ids(n_cards)
    return [
        make_log_row(card_id, n, 1.0 + n / 100)
        for n in range(n_days)
        for card_id in card_ids
    ]


def test_training_cycle_shuffles_prices_once(spark, tmp_path, ledger):
    rows = generate_daily_log()
    migrate_log(create_df(spark, "price_log", rows[-1:]), ledger)
    append_input_file(tmp_path, "price_log", rows[:-1])
    historical_df = read_table(spark, str(tmp_path), "price_log")
    state_store = TrainingStateStore(
        str(tmp_path / "memory"), ledger, historical_df, 14
    )

    def run_cycle():
        with state_store.knowing(ledger.runs()) as (signals_df, _):
            assert signals_df.count() == len(rows)

    assert len(rows) <= measure_shuffle_write(spark, run_cycle)[0] < 1.2 * len(rows)


def test_hot_key_is_preaggregated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    hot_key_rows = [make_log_row("hot", n % 2, 1.0 + n) for n in range(1000)]
    log_df = create_df(spark, "price_log", generate_daily_log(50, 3) + hot_key_rows)
    repartitioned_df = series.repartition_by_card(log_df)
    assert repartitioned_df.rdd.getNumPartitions() == 12
    assert_rows_equal(
        repartitioned_df.filter(F.col("card_id") == "hot").select("usd"),
        [(999.0,), (1000.0,)],
    )
    assert_rows_equal(
        series.daily_prices(repartitioned_df), series.daily_prices(log_df).collect()
    )


def test_alert_shuffle_bytes_are_bounded_by_batch_size(spark, as_if_large, tmp_path):
    append_input_file(tmp_path, "price_log", generate_daily_log(3000))
    batch_df = read_table(spark, str(tmp_path), "price_log").select(*PriceAlerts.inputs)
    alerts = PriceAlerts(spark, str(tmp_path / "alerts"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        baseline_writer = (
            batch_df.repartition("card_id").write.format("noop").mode("append")
        )
        _, baseline_bytes = measure_shuffle_write(spark, baseline_writer.save)
        _, n_bytes = measure_shuffle_write(spark, lambda: alerts.absorb(batch_df))
    assert n_bytes < 2.5 * baseline_bytes


def test_compaction_shuffles_once_and_limits_file_count(spark, tmp_path, ledger):
    append_input_file(tmp_path, "price_log", rows := generate_daily_log())
    log_df = read_table(spark, str(tmp_path), "price_log")
    output_dir = tmp_path / "daily"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        n_rows, _ = measure_shuffle_write(
            spark, lambda: compact_by_day(log_df, str(output_dir), ledger.quarantine)
        )
    assert len(rows) <= n_rows < 1.2 * len(rows)
    assert 28 <= len(list(output_dir.rglob("part-*"))) < 28 + 8


def test_hot_key_deduplication_keeps_latest_row_and_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    hot_key_rows = [
        make_log_row("hot", 0, n % 5 - 1.0, 8 + n % 2, rarity=f"r{n % 3}")
        for n in range(999)
    ]
    latest_df = versions.latest_row_per_day(
        create_df(spark, "price_log", [*hot_key_rows, make_log_row("a", 0, 1.0)])
    )
    assert_rows_equal(
        latest_df.select("card_id", F.hour("snapshot_ts"), "usd", "rarity", "n_rows"),
        [("hot", 9, 3.0, "r2", 999), ("a", 8, 1.0, "common", 1)],
    )


def test_features_are_shuffled_once_by_card_and_once_for_storage(spark, tmp_path):
    append_input_file(tmp_path, "price_log", rows := generate_daily_log())
    n_rows, _ = measure_shuffle_write(
        spark, lambda: forecast_features(spark, str(tmp_path))
    )
    assert 2 * len(rows) <= n_rows < 2.2 * len(rows)

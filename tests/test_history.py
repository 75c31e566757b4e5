"""Tests that table maintenance jobs are idempotent and leave unrelated data unchanged."""

import contextlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardledger.jobs import compaction, history
from cardledger.jobs.current_prices import CurrentPrices
from cardledger.jobs.merge import MergedHistory, MergeReport
from cardledger.sources.storage import Location
from cardledger.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    card_json,
    get_data_file_mtimes,
    day,
    make_feed_rows,
    create_df,
    make_log_row,
    make_timestamp,
)

LOG_ROWS = [
    make_log_row("a", 0, 1.0),
    make_log_row("a", 1, 2.0),
    make_log_row("b", 1, 3.0),
    make_log_row("a", 0, 4.0, stamp="timestamp"),
]


def catalog(spark, **prices):
    rows = [
        {"card_id": card_id, "prices": {"usd": usd}} for card_id, usd in prices.items()
    ]
    return create_df(spark, "card_catalog", rows)


def read_stored_prices(ledger):
    return ledger.history.read().select("snapshot_ts", "card_id", "usd")


def line(card_id, day_offset, usd):
    return f'"{make_log_row(card_id, day_offset, usd)["stamp"]}",Red Bolt,{card_id},1,s1,rare,{usd}'


def inject_failure_for_card(df, card_id):
    """Return a DataFrame that raises an error when ``usd`` is evaluated for the given card."""
    usd = F.when(F.col("card_id") == card_id, F.raise_error(F.lit("lost"))).otherwise(
        F.col("usd")
    )
    return df.withColumn("usd", usd)


@contextlib.contextmanager
def stopped_between_moves(monkeypatch):
    """Interrupt a partition swap after the old partition is moved out, before the new one is moved in."""
    original_move_to = Location.move_to

    def move_then_fail(*args):
        original_move_to(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_fail)
        yield


def test_append_snapshot_leaves_earlier_runs_unchanged(spark, ledger):
    assert history.migrate_log(create_df(spark, "price_log", LOG_ROWS), ledger) == 3
    mtimes_before = get_data_file_mtimes(ledger.history.path)
    assert (
        history.append_snapshot(catalog(spark, a=None), make_timestamp(2), ledger) == 0
    )
    assert get_data_file_mtimes(ledger.history.path) == mtimes_before
    assert (
        history.append_snapshot(
            catalog(spark, a="5", b="n/a"), make_timestamp(2), ledger
        )
        == 1
    )
    assert mtimes_before.items() < get_data_file_mtimes(ledger.history.path).items()
    assert_rows_equal(
        ledger.quarantine.read().select("source", "reject_reason"),
        [("price_log", "bad_stamp"), ("catalog", "bad_price")],
    )


def test_rerunning_migration_appends_only_new_rows(spark, ledger):
    extended_rows = [*LOG_ROWS, make_log_row("b", 0, 5.0)]
    log_dfs = [
        create_df(spark, "price_log", rows)
        for rows in (LOG_ROWS, LOG_ROWS[:2], extended_rows)
    ]
    assert [history.migrate_log(log_df, ledger) for log_df in log_dfs] == [3, 0, 1]
    assert_rows_equal(
        ledger.history.read().select("usd"), [(1.0,), (2.0,), (3.0,), (5.0,)]
    )


def test_migration_preserves_rows_from_all_logs_sharing_a_run(spark, ledger):
    logs = [("first", "ab"), ("second", "x"), ("third", "xyz"), ("first", "aa")]
    logs = [
        (
            create_df(
                spark,
                "price_log",
                [make_log_row(card_id, 0, 1.0) for card_id in card_ids],
            ),
            source,
        )
        for source, card_ids in logs
    ]
    assert [history.migrate_log(log_df, ledger, source) for log_df, source in logs] == [
        2,
        1,
        3,
        1,
    ]
    mtimes_before = get_data_file_mtimes(ledger.history.path)
    assert history.migrate_log(logs[0][0], ledger, "first") == 0
    assert get_data_file_mtimes(ledger.history.path) == mtimes_before
    assert sorted(row.card_id for row in ledger.history.read().collect()) == list(
        "aabxxyz"
    )


def test_rerunning_migration_does_not_revert_replay(spark, ledger):
    history.migrate_log(create_df(spark, "price_log", LOG_ROWS), ledger)
    history.replay_run(catalog(spark, a="7"), make_timestamp(1), ledger)
    for rows in (LOG_ROWS, [*LOG_ROWS, make_log_row("c", 1, 5.0)]):
        assert history.migrate_log(create_df(spark, "price_log", rows), ledger) == 0
    assert_rows_equal(
        read_stored_prices(ledger),
        [(make_timestamp(0), "a", 1.0), (make_timestamp(1), "a", 7.0)],
    )
    reason_counts_df = ledger.quarantine.read().groupBy("reject_reason").count()
    assert_rows_equal(reason_counts_df, [("bad_stamp", 1), ("run_replaced", 3)])


def test_replay_overwrites_only_target_run_partition(spark, ledger):
    history.migrate_log(create_df(spark, "price_log", LOG_ROWS), ledger)
    other_run_dir = Path(ledger.history.path, "run_id=20250303T080000Z")
    mtimes_before = get_data_file_mtimes(other_run_dir)
    for replay_prices in (
        {"a": "7", "b": None, "c": "x"},
        {"a": "7", "b": None, "c": "x"},
        {"a": None},
    ):
        history.replay_run(catalog(spark, **replay_prices), make_timestamp(1), ledger)
        assert_rows_equal(
            read_stored_prices(ledger),
            [(make_timestamp(0), "a", 1.0), (make_timestamp(1), "a", 7.0)],
        )
    assert mtimes_before and get_data_file_mtimes(other_run_dir) == mtimes_before
    assert ledger.quarantine.read().filter("reject_reason = 'bad_price'").count() == 1


def test_replay_retains_old_files_and_can_be_retried_after_interruption(
    spark, ledger, monkeypatch
):
    history.migrate_log(create_df(spark, "price_log", LOG_ROWS), ledger)
    contents_before = {
        path.read_bytes() for path in get_data_file_mtimes(ledger.history.path)
    }
    with stopped_between_moves(monkeypatch):
        history.replay_run(catalog(spark, a="7"), make_timestamp(1), ledger)
    history.replay_run(catalog(spark, a="7"), make_timestamp(1), ledger)
    assert_rows_equal(
        spark.read.parquet(ledger.history.path).select("usd"), [(1.0,), (7.0,)]
    )
    assert contents_before < {
        path.read_bytes() for path in get_data_file_mtimes(ledger.history.path)
    }


def test_failed_partition_overwrite_leaves_history_unchanged(spark, ledger):
    history.migrate_log(create_df(spark, "price_log", LOG_ROWS), ledger)
    rows_before = read_stored_prices(ledger).collect()
    with pytest.raises(Exception, match="lost"):
        ledger.history.replace_partitions(
            inject_failure_for_card(ledger.history.read(), "b")
        )
    assert_rows_equal(read_stored_prices(ledger), rows_before)


def test_append_does_not_commit_files_staged_by_killed_job(spark, ledger):
    history.append_snapshot(catalog(spark, a="1"), make_timestamp(0), ledger)
    partition_name = "run_id=20250303T080000Z"
    staging_dir = Path(
        ledger.history.path,
        "_temporary",
        "0",
        "task_2025_0001_m_000000",
        partition_name,
    )
    staging_dir.mkdir(parents=True)
    (committed_file,) = get_data_file_mtimes(Path(ledger.history.path, partition_name))
    (staging_dir / "part-killed.parquet").write_bytes(committed_file.read_bytes())
    history.append_snapshot(catalog(spark, a="2"), make_timestamp(1), ledger)
    assert_rows_equal(
        read_stored_prices(ledger),
        [(make_timestamp(0), "a", 1.0), (make_timestamp(1), "a", 2.0)],
    )


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "card_id string, usd double")
    assert (table.read().collect(), table.notes()) == ([], None)
    table.publish(create_df(spark, table.schema, [("a", 1.0), ("b", 2.0)]), step=1)
    with pytest.raises(Exception, match="lost"):
        table.publish(inject_failure_for_card(table.read(), "b"), step=2)
    assert table.notes() == {"step": 1}
    table.publish(table.read().withColumn("usd", F.col("usd") * 2), step=2)
    assert_rows_equal(table.read(), [("a", 2.0), ("b", 4.0)])


def test_rerunning_import_appends_only_new_lines(spark, ledger):
    history.migrate_log(create_df(spark, "price_log", LOG_ROWS[:1]), ledger)
    # The truncated line is synthetic.
    lines = list(
        enumerate([line("a", 0, 1), line("a", 0, 1), '"03/03', line("b", 2, 5)])
    )
    appended_counts = [
        history.import_log_lines(
            create_df(spark, "csv_log_lines", batch), "laptop", ledger
        )
        for batch in (lines[:3], lines, lines)
    ]
    assert appended_counts == [2, 1, 0]
    assert_rows_equal(
        read_stored_prices(ledger),
        [*[(make_timestamp(0), "a", 1.0)] * 3, (make_timestamp(2), "b", 5.0)],
    )
    assert_rows_equal(
        ledger.quarantine.read().select("record_id", "raw_text"), [(2, '"03/03')]
    )


def test_merge_is_idempotent_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    merged_history = MergedHistory(spark, str(tmp_path))
    merged_history.store_main(create_df(spark, "price_log", LOG_ROWS))
    mtimes_before = get_data_file_mtimes(tmp_path / "run_id=20250303T080000Z")
    csv_lines = [
        line("a", 1, 2.5),
        line("a", 1, 1),
        line("c", 1, 1),
        line("c", 2, 4),
        line("", 2, 4),
    ]
    lines_df = create_df(spark, "csv_log_lines", enumerate(csv_lines))
    with stopped_between_moves(monkeypatch):
        merged_history.merge(lines_df)
    for expected_report in (MergeReport(2, 2, 1), MergeReport(0, 4, 1)):
        assert merged_history.merge(lines_df) == expected_report
        assert_rows_equal(
            merged_history.read(),
            [
                (make_timestamp(0), "a", 1.0, "main", False),
                (make_timestamp(1), "a", 2.0, "both", True),
                (make_timestamp(1), "b", 3.0, "main", False),
                (make_timestamp(1), "c", 1.0, "second", False),
                (make_timestamp(2), "c", 4.0, "second", False),
            ],
        )
    assert (
        mtimes_before
        and get_data_file_mtimes(tmp_path / "run_id=20250303T080000Z") == mtimes_before
    )


def test_upserts_resume_after_interruption_and_late_feeds_do_not_overwrite_newer_prices(
    spark, tmp_path, monkeypatch
):
    log_df = create_df(spark, "price_log", LOG_ROWS)
    late_feed = make_feed_rows(
        2, [card_json("a", "99"), card_json("c", "6")], landed_at=make_timestamp(9)
    )
    records_df = create_df(
        spark, "feed_records", [*make_feed_rows(3, [card_json("a", "5")]), *late_feed]
    )
    CurrentPrices(spark, str(tmp_path)).seed(log_df)
    original_publish = VersionedTable.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish", publish_then_fail)
        CurrentPrices(spark, str(tmp_path)).catch_up(records_df, days_per_batch=1)

    resumed_job = CurrentPrices(spark, str(tmp_path))
    resumed_job.seed(log_df)
    assert [resumed_job.catch_up(records_df, days_per_batch=1) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows_equal(
        resumed_job.read(),
        [
            ("a", make_timestamp(3), 5.0, "updated"),
            ("b", make_timestamp(1), 3.0, "unchanged"),
            ("c", make_timestamp(2), 6.0, "inserted"),
        ],
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_upsert_result_is_independent_of_order_and_batching(spark, tmp_path, order):
    rows = make_feed_rows(
        2, [card_json("a", "1"), card_json("b", "2")]
    ) + make_feed_rows(3, [card_json("c")])
    prices = CurrentPrices(spark, str(tmp_path))
    for i in order:
        prices.catch_up(create_df(spark, "feed_records", [rows[i]]))
    assert_rows_equal(
        prices.read().select("card_id", "usd"), [("a", 1.0), ("b", 2.0), ("c", 1.5)]
    )


def test_compaction_is_idempotent(spark, tmp_path, ledger):
    log_df = create_df(
        spark,
        "price_log",
        [*LOG_ROWS, make_log_row("a", 1, 1.5, hour=9), make_log_row(None, 1, 1.0)],
    )
    for _ in range(2):
        table = compaction.compact_by_day(
            log_df, str(tmp_path / "daily"), ledger.quarantine
        )
        assert (table.read().count(), ledger.quarantine.read().count()) == (3, 2)
    partition_df = spark.read.parquet(str(tmp_path / "daily" / f"day={day(1)}"))
    assert_rows_equal(
        partition_df.select("card_id", "usd", "n_rows"), [("a", 1.5, 2), ("b", 3.0, 1)]
    )


def test_old_daily_rows_roll_up_to_weekly_tier(spark, tmp_path):
    for last_day_offset, expected_grains in (
        (34, ["day"] * 4),
        (35, ["week", "week", "day"]),
    ):
        log_df = create_df(
            spark, "price_log", [*LOG_ROWS, make_log_row("a", last_day_offset, 1.0)]
        )
        rollup_table = compaction.roll_up_history(log_df, str(tmp_path))
        assert_rows_equal(
            rollup_table.read().select("grain"), [(grain,) for grain in expected_grains]
        )

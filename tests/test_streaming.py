"""Streams end with the same table whatever the arrival order, the batches and the stops."""

import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardledger.jobs.ingest import ingest_to_ledger
from cardledger.plans import streams_sql
from cardledger.sources.ledger import Ledger
from cardledger.sources.partitioned import PartitionedTable
from cardledger.sources.tables import read_table, stream_table
from cardledger.sources.versioned import VersionedTable
from cardledger.streaming.feed_arrivals import FeedArrivals
from cardledger.streaming.ingest import ingest_stream
from cardledger.streaming.latest_prices import PriceBoard
from cardledger.streaming.price_alerts import PriceAlerts
from cardledger.streaming.search_errors import SearchErrorRates
from cardledger.streaming.search_hits import SavedSearchHits
from cardledger.streaming.set_stats import DailySetStats
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    append_input_file,
    make_log_row,
    make_timestamp,
)

STREAMING_TABLE_CASES = [
    (PriceBoard, "price_log", streams_sql.STREAM_LATEST_PRICES),
    (PriceAlerts, "price_log", streams_sql.STREAM_PRICE_ALERTS),
    (DailySetStats, "price_log", streams_sql.STREAM_DAILY_SET_STATS),
    (SearchErrorRates, "search_responses", streams_sql.STREAM_SEARCH_ERROR_RATES),
    (SavedSearchHits, "feed_records", streams_sql.STREAM_SAVED_SEARCH_HITS),
    (FeedArrivals, "feed_records", streams_sql.STREAM_FEED_ARRIVALS),
]


def split_into_batches(name):
    """An odd table's rows in random order: two large files, and then a few stragglers."""
    rows = getattr(odd_tables, name)()
    random.Random(5).shuffle(rows)
    return rows[4::2], rows[5::2], rows[:4]


def run_stream_with_crash(monkeypatch, owner, method, start):
    """Start a stream that dies right after its first call of a method."""
    original = getattr(owner, method)

    def call_then_die(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, call_then_die)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start().awaitTermination()


@pytest.mark.parametrize(
    ("kind", "name", "sql"),
    STREAMING_TABLE_CASES,
    ids=[kind.__name__ for kind, *_ in STREAMING_TABLE_CASES],
)
def test_a_live_table_is_right_after_every_start(
    spark, odd_dir, tmp_path, monkeypatch, kind, name, sql
):
    shutil.copytree(
        Path(odd_dir, "search_queries.parquet"), tmp_path / "search_queries.parquet"
    )
    static = (
        [read_table(spark, odd_dir, "search_queries")]
        if kind is SavedSearchHits
        else []
    )
    table = kind(spark, str(tmp_path / "live"), *static)

    def start():
        return table.follow(stream_table(spark, str(tmp_path), name))

    for number, rows in enumerate(split_into_batches(name)):
        file = append_input_file(tmp_path, name, rows)
        if number == 1:
            run_stream_with_crash(monkeypatch, VersionedTable, "publish", start)
        if number == 2:
            written_long_ago = make_timestamp(0).timestamp()
            os.utime(file, (written_long_ago, written_long_ago))
        start().awaitTermination()
        assert_matches_sql(table.read(), tmp_path, sql)

    before = get_data_file_mtimes(tmp_path)
    start().awaitTermination()
    assert get_data_file_mtimes(tmp_path) == before


def test_late_rows_add_change_and_withdraw_alerts(spark, tmp_path):
    alerts = PriceAlerts(spark, str(tmp_path / "live"))
    up_and_down = [
        (make_timestamp(45), 10.0, 2.0, "up"),
        (make_timestamp(90), 5.0, 10.0, "down"),
    ]
    steps = [
        ([make_log_row("a", 0, 2.0)], []),
        ([make_log_row("a", 90, 5.0)], [(make_timestamp(90), 5.0, 2.0, "up")]),
        ([make_log_row("a", 45, 3.0)], []),
        ([make_log_row("a", 45, 10.0)], up_and_down),
        ([make_log_row("a", 130, 5.0)], up_and_down),
    ]
    for rows, expected in steps:
        append_input_file(tmp_path, "price_log", rows)
        alerts.follow(
            stream_table(spark, str(tmp_path), "price_log")
        ).awaitTermination()
        assert_rows_equal(alerts.read().drop("card_id"), expected)


def test_a_batch_works_only_on_the_prices_around_its_own(spark, tmp_path, monkeypatch):
    alerts = PriceAlerts(spark, str(tmp_path))
    compared = []
    compare = PriceAlerts._alerts
    days = [0, 1, 30, 32, 60, 90, 91]
    alerts.absorb(
        create_df(
            spark, "price_log", [make_log_row(c, n, 1.0) for c in "abc" for n in days]
        )
    )

    def recording(self, prices):
        compared.append(set(prices.select("card_id", "priced_at").collect()))
        return compare(self, prices)

    monkeypatch.setattr(PriceAlerts, "_alerts", recording)
    alerts.absorb(
        create_df(
            spark, "price_log", [make_log_row("a", 31, 2.0), make_log_row("b", 92, 0.5)]
        )
    )
    late = {("a", make_timestamp(n)) for n in (1, 30, 31, 32, 60)}
    assert compared == [late | {("b", make_timestamp(91)), ("b", make_timestamp(92))}]
    assert_rows_equal(
        alerts.read().select("card_id", "priced_at", "direction"),
        [
            ("a", make_timestamp(31), "up"),
            ("a", make_timestamp(32), "down"),
            ("b", make_timestamp(92), "down"),
        ],
    )


def test_each_record_is_ingested_once(spark, odd_dir, tmp_path, ledger, monkeypatch):
    fetch_runs = read_table(spark, odd_dir, "fetch_runs")
    all_records = read_table(spark, odd_dir, "feed_records")
    at_once = Ledger(spark, str(tmp_path / "at_once"))
    ingest_to_ledger(fetch_runs, all_records, at_once)

    def start(checkpoint="checkpoint", **options):
        records = stream_table(spark, str(tmp_path), "feed_records", **options)
        return ingest_stream(records, fetch_runs, ledger, str(tmp_path / checkpoint))

    first, *later = split_into_batches("feed_records")
    append_input_file(tmp_path, "feed_records", first)
    run_stream_with_crash(monkeypatch, PartitionedTable, "append", start)
    ingest_to_ledger(fetch_runs, all_records, ledger, make_timestamp(44))
    for rows in later:
        append_input_file(tmp_path, "feed_records", rows)
    file_by_file = start(max_batch_bytes=1)
    file_by_file.awaitTermination()
    assert len(file_by_file.recentProgress) == 3
    assert_rows_equal(ledger.history.read(), at_once.history.read().collect())
    assert_rows_equal(ledger.quarantine.read(), at_once.quarantine.read().collect())

    before = get_data_file_mtimes(tmp_path)
    start().awaitTermination()
    start("after_losing_the_checkpoint").awaitTermination()
    assert get_data_file_mtimes(tmp_path) == before

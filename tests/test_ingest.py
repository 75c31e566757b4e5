"""Tests for the daily ingestion job. All card data, including malformed records, is synthetic."""

import csv
import logging
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cardledger.jobs.ingest import ingest_snapshot, ingest_to_ledger
from cardledger.operators.manifests import resolve_dataset
from cardledger.operators.validation import validate_cards
from cardledger.plans.ingestion import catalog_price_snapshot, scan_manifest_entries
from cardledger.schemas import SNAPSHOT_SCHEMA
from cardledger.sources.csv_log import read_csv_log, write_csv_log
from tests.odd_tables import MALFORMED
from tests.support import (
    assert_rows_equal,
    card_json,
    get_data_file_mtimes,
    make_feed_rows,
    create_df,
    make_timestamp,
    run_row,
)

HEADER = "timestamp,name,id,collector_number,set,rarity,usd\n"

CLEAN_FEED = [
    card_json("c1", extra=1),
    card_json("c1"),
    card_json("c2", "0.00", name='Æna, "the Old"'),
    card_json("c3", 2.5, name=" Padded ", rarity=None),
    card_json("c4", "-1", name="Two\nLines"),
    card_json("c5", None),
    card_json("c6", prices={}),
    '{"id": "c7"}',
]


def inputs(spark, *feeds):
    """Return the fetch_runs and feed_records DataFrames, with one run per feed on consecutive days."""
    records = [
        row
        for run_index, texts in enumerate(feeds)
        for row in make_feed_rows(run_index, texts)
    ]
    runs = map(run_row, range(len(feeds)))
    return create_df(spark, "fetch_runs", runs), create_df(
        spark, "feed_records", records
    )


def test_validation_assigns_first_matching_verdict(spark):
    expected = [
        *[(text, "malformed_json", None) for text in MALFORMED],
        (card_json(prices=None, without=["name"]), "null_prices", None),
        (card_json(usd=None, without=["name"]), "unpriced", None),
        (card_json(prices={"USD": "1", "eur": "1"}), "unpriced", None),
        (card_json(without=["prices"]), "unpriced", None),
        (card_json(usd="abc", without=["id", "name"]), "missing_key", "name"),
        (
            card_json(without=["set"], faces=[{"set": "s1"}], Set="s1"),
            "missing_key",
            "set",
        ),
        *[
            (card_json(usd=usd), "bad_price", None)
            for usd in ("", "1,000", True, {"amount": "1"})
        ],
        *[
            (card_json(usd=usd), "kept", None)
            for usd in ("0.00", "-1", 2.5, " 1e3 ", "NaN")
        ],
        (card_json(name=None), "kept", None),
    ]
    records_df = create_df(
        spark, "feed_records", make_feed_rows(0, [row[0] for row in expected])
    )
    assert_rows_equal(
        validate_cards(records_df).select("card_json", "verdict", "absent_key"),
        expected,
    )


def test_log_is_written_in_expected_csv_dialect(spark, tmp_path):
    (report,) = ingest_snapshot(
        *inputs(spark, CLEAN_FEED), str(tmp_path / "new" / "log")
    )
    assert (report.outcome, report.n_rows, report.n_unpriced) == ("ok", 5, 3)
    parts = [
        path.read_text(encoding="utf-8") for path in get_data_file_mtimes(tmp_path)
    ]
    assert all(part.startswith(HEADER) for part in parts)
    lines = "".join(part.removeprefix(HEADER) for part in parts).split(
        '"03/03/2025, 08:00:00",'
    )
    assert sorted(lines) == [
        "",
        " Padded ,c3,007,s1,,2.5\n",
        '"Two\nLines",c4,007,s1,common,-1.0\n',
        '"Æna, ""the Old""",c2,007,s1,common,0.0\n',
        "Red Bolt,c1,007,s1,common,1.5\n",
        "Red Bolt,c1,007,s1,common,1.5\n",
    ]


FIELD_STRATEGY = (
    st.text(st.sampled_from('a #,"\\\n\r\t\0é\U0001f702'), min_size=1) | st.none()
)


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(st.just("a, b"), *[FIELD_STRATEGY] * 5, st.floats()),
        min_size=30,
        unique=True,
    )
)
def test_csv_log_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    log_dir = tmp_path_factory.mktemp("log")
    write_csv_log(create_df(spark, SNAPSHOT_SCHEMA, rows), str(log_dir))
    assert_rows_equal(read_csv_log(spark, str(log_dir)), rows)
    records = []
    for path in get_data_file_mtimes(log_dir):
        with path.open(encoding="utf-8", newline="") as part_file:
            records += [fields[:6] for fields in csv.reader(part_file)][1:]
    assert sorted(records) == sorted([field or "" for field in row[:6]] for row in rows)


def test_failed_run_is_reported_and_writes_no_rows(spark, tmp_path, caplog):
    invalid_feed = [*CLEAN_FEED, card_json(usd="n/a")]
    reports = ingest_snapshot(
        *inputs(spark, invalid_feed, [], CLEAN_FEED), str(tmp_path)
    )
    outcomes = [(report.outcome, report.n_rows, report.failed) for report in reports]
    assert outcomes == [("rejected", 0, True), ("no_feed", 0, True), ("ok", 5, False)]
    assert sum(record.levelno == logging.ERROR for record in caplog.records) == 2
    timestamps_df = read_csv_log(spark, str(tmp_path)).select("timestamp")
    assert_rows_equal(timestamps_df, [("05/03/2025, 08:00:00",)] * 5)


def test_feed_without_prices_writes_nothing(spark, tmp_path, ledger):
    unpriced_inputs = inputs(spark, CLEAN_FEED[5:])
    (report,) = ingest_snapshot(*unpriced_inputs, str(tmp_path / "log"))
    assert (report.outcome, report.failed) == ("no_prices", False)
    assert ingest_to_ledger(*unpriced_inputs, ledger) == [report]
    assert not list(tmp_path.iterdir())


def test_selected_run_is_appended_without_rewriting_log(spark, tmp_path):
    two_runs = inputs(spark, CLEAN_FEED, CLEAN_FEED[:1])
    ingest_snapshot(*two_runs, str(tmp_path), make_timestamp(0))
    mtimes_before = get_data_file_mtimes(tmp_path)
    ingest_snapshot(*two_runs, str(tmp_path), make_timestamp(1))
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    assert read_csv_log(spark, str(tmp_path)).count() == 6
    with pytest.raises(LookupError):
        ingest_snapshot(*two_runs, str(tmp_path), make_timestamp(2))


def test_ledger_quarantines_invalid_records_and_retry_is_idempotent(spark, ledger):
    two_runs = inputs(spark, CLEAN_FEED, [*CLEAN_FEED, "[]", None])
    _, report = ingest_to_ledger(*two_runs, ledger)
    assert (report.n_records, report.n_kept, report.n_unpriced, report.n_rejected) == (
        10,
        5,
        3,
        2,
    )
    first_partition = Path(ledger.history.path, "run_id=20250303T080000Z")
    mtimes_before = get_data_file_mtimes(first_partition)
    history_rows = ledger.history.read().collect()

    assert ingest_to_ledger(*two_runs, ledger, make_timestamp(1)) == [report]
    assert mtimes_before and get_data_file_mtimes(first_partition) == mtimes_before
    assert_rows_equal(ledger.history.read(), history_rows)
    assert_rows_equal(ledger.quarantine.read().select("raw_text"), [("[]",), (None,)])
    assert ledger.runs() == [make_timestamp(0), make_timestamp(1)]


def test_run_with_only_invalid_records_fails_in_non_strict_mode(spark, ledger):
    (report,) = ingest_to_ledger(*inputs(spark, ["<html>"]), ledger)
    assert (report.outcome, report.failed) == ("rejected", True)


def test_strict_mode_excludes_invalid_feed_from_history(spark, ledger):
    ingest_to_ledger(
        *inputs(spark, CLEAN_FEED, [*CLEAN_FEED, "[]"]), ledger, strict=True
    )
    assert ledger.runs() == [make_timestamp(0)]
    assert_rows_equal(
        ledger.quarantine.read().select("run_ts", "raw_text"),
        [(make_timestamp(1), "[]")],
    )


def test_resolves_non_default_dataset(spark):
    body = '{"data": [{"type": "default_cards"}, {"type": "art", "download_uri": "art.json"}]}'
    runs_df = create_df(
        spark, "fetch_runs", [run_row(0, manifest_body=body), run_row(1)]
    )
    resolved_df = resolve_dataset(runs_df, "art").select("found", "download_uri")
    assert_rows_equal(resolved_df, [(True, "art.json"), (False, None)])


def test_unreadable_manifests_and_invalid_prices_are_logged(spark, odd_dir, caplog):
    scan_manifest_entries(spark, odd_dir)
    catalog_price_snapshot(spark, odd_dir)
    assert caplog.text.count("Unreadable manifest") == 9
    assert caplog.text.count("Price is not a number") == 22

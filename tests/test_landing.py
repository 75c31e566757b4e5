"""Tests for feed files in the landing directory. All cards and corrupt files are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from cardledger.cli import main
from cardledger.jobs.feed_files import read_landed_runs, read_feed_files
from cardledger.jobs.ingest import ingest_snapshot, ingest_to_ledger
from cardledger.operators.catalog import build_catalog
from cardledger.operators.validation import validate_cards
from cardledger.plans import ingestion
from cardledger.sources import json_arrays
from cardledger.sources.landing import (
    FeedLayout,
    describe_feeds,
    land_feeds,
    land_statuses,
    land_single_file_feeds,
    scan_card_feed,
    scan_manifest,
)
from tests.support import (
    FEED_URI,
    assert_rows_equal,
    card_json,
    get_data_file_mtimes,
    make_feed_rows,
    create_df,
    append_input_file,
    make_timestamp,
    get_physical_plan,
    run_row,
    settings,
)

ARRAY = f"[{card_json('a')},\n{card_json('b', None)}]"
LINES = f"{card_json('a')}\r\n{card_json('b', None)}\n"
EDGE_CASE_CARDS = [
    card_json(name={"z": "x", "a": "y"}),
    card_json(frame=1).replace("1}", '1, "frame": 2}'),
    card_json().replace('"1.50"', '"1.50", "eur": "1", "eur": "2"'),
    card_json().replace('"1.50"', '"x", "more": {"usd": "}"}, "usd" : "1.50"'),
]


def scan_first_run(spark, landing_dir, layout):
    feeds_df = create_df(
        spark,
        "run_ts timestamp_ntz, download_uri string",
        [(make_timestamp(0), FEED_URI)],
    )
    return scan_card_feed(spark, str(landing_dir / "feeds"), layout, feeds_df)


def write_landing_files(landing_dir, run_index, feed_files, manifest=None):
    run_partition = f"run_id={make_timestamp(run_index):%Y%m%dT%H%M%SZ}"
    feed_partition = f"feed_id={hashlib.md5(FEED_URI.encode()).hexdigest()}"
    files = {
        f"feeds/{run_partition}/{feed_partition}/cards {n}.json": text
        for n, text in enumerate(feed_files)
    }
    body = run_row(run_index)["manifest_body"] if manifest is None else manifest
    files[f"manifests/{run_partition}/manifest.json"] = body
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text)


@pytest.mark.parametrize(
    ("layout", "sound", "broken"),
    [
        (
            FeedLayout.ARRAY,
            ARRAY,
            ["", " ", ARRAY[:-1], ARRAY[:40], ARRAY * 2, '{"status": 404}'],
        ),
        (
            FeedLayout.ARRAY_LINES,
            f"[\n  {ARRAY[1:-1]}\r\n]\n",
            ["", " ", ARRAY[:-1], ARRAY.splitlines()[0], ARRAY * 2, '{"status": 404}'],
        ),
        (FeedLayout.LINES, LINES, ["", LINES[:40], "<html>"]),
    ],
    ids=list(FeedLayout),
)
def test_corrupt_file_fails_its_run(spark, tmp_path, layout, sound, broken):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, 0, [sound, sound])
    write_landing_files(landing_dir, 1, [])
    write_landing_files(landing_dir, 2, [sound], manifest="")
    for run_index, text in enumerate(broken, 3):
        write_landing_files(landing_dir, run_index, [sound, text])
    manifests_df = scan_manifest(spark, str(landing_dir / "manifests"))
    inputs = read_landed_runs(manifests_df, str(landing_dir), layout)
    reports = ingest_snapshot(*inputs, str(tmp_path / "log"))
    assert [(report.outcome, report.n_rows) for report in reports] == [
        *[("ok", 2), ("no_feed", 0), ("no_dataset", 0)],
        *[("rejected", 0)] * len(broken),
    ]


def test_distinguishes_empty_feed_from_corrupt_feed(spark, tmp_path):
    for run_index, files in enumerate([["[]"], [""], [ARRAY], [ARRAY], []]):
        write_landing_files(tmp_path, run_index, files)
    expected_counts = [
        (make_timestamp(run_index), FEED_URI, n)
        for run_index, n in enumerate([0, 0, 2, 3, 1])
    ]
    feeds_df = create_df(
        spark,
        "run_ts timestamp_ntz, download_uri string, n_records bigint",
        expected_counts,
    )
    scan = read_feed_files(feeds_df, str(tmp_path / "feeds"), FeedLayout.ARRAY)
    assert_rows_equal(
        scan.cards.select("run_ts", "id"),
        [(make_timestamp(2), "a"), (make_timestamp(2), "b")],
    )
    assert_rows_equal(
        scan.broken().select("run_ts", "reason"),
        [
            (make_timestamp(1), "malformed_json"),
            (make_timestamp(3), "wrong_record_count"),
            (make_timestamp(4), "wrong_record_count"),
        ],
    )


def test_large_feed_is_written_as_multiple_array_files(spark, tmp_path):
    ids = [f"c{i}" for i in range(200)]
    records_df = create_df(
        spark, "feed_records", make_feed_rows(0, map(card_json, ids))
    )
    path = tmp_path / "feeds"
    land_feeds(
        records_df,
        describe_feeds(records_df),
        str(path),
        FeedLayout.ARRAY,
        file_bytes=2000,
    )
    arrays = [json.loads(file.read_text()) for file in get_data_file_mtimes(path)]
    assert max(map(len, arrays)) < 40
    assert sorted(card["id"] for array in arrays for card in array) == sorted(ids)


@pytest.mark.parametrize("layout", [FeedLayout.ARRAY, FeedLayout.ARRAY_LINES])
def test_line_delimited_array_is_read_in_parallel_preserving_order(
    spark, tmp_path, layout
):
    texts = [card_json(f"c{i}") for i in range(300)]
    write_landing_files(tmp_path, 0, ["[{}]".format(",\n".join(texts))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records_df = scan_first_run(spark, tmp_path, layout)
        rows = records_df.select(
            "position", "card_json", F.spark_partition_id()
        ).collect()
    assert [row.card_json for row in sorted(rows)] == texts
    assert len({partition_id for *_, partition_id in rows}) > 5


@pytest.mark.parametrize("comma", [",", " \r\n,\t"])
def test_array_is_read_in_parallel_at_arbitrary_split_offsets(
    spark, tmp_path, monkeypatch, comma
):
    rng = random.Random(1)

    def generate_json_value(depth):
        text = "".join(rng.choices('{}[],:"\\é a', k=rng.choice([0, 3, 12, 200])))
        children = [
            generate_json_value(depth - 1)
            for _ in range(rng.randrange(3) if depth else 0)
        ]
        return rng.choice([text, 7, None, children, {text: children}, {text: {}}])

    texts = [json.dumps(generate_json_value(3), ensure_ascii=False) for _ in range(600)]
    write_landing_files(tmp_path, 0, [f"[{comma.join(texts)}]"])
    monkeypatch.setattr(json_arrays, "STRETCH_BYTES", 50)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records_df = scan_first_run(spark, tmp_path, FeedLayout.ARRAY)
        rows = records_df.select(
            "position", "card_json", F.spark_partition_id()
        ).collect()
    assert [row.card_json for row in sorted(rows)] == texts
    assert len({partition_id for *_, partition_id in rows}) > 5


@pytest.mark.parametrize("layout", FeedLayout)
def test_record_ids_are_sequential_across_splits_and_files(
    spark, tmp_path, ledger, layout
):
    texts = [card_json(f"c{i}", "1" if i % 3 else None) for i in range(120)]
    template, separator = (
        ("{}", "\n") if layout == FeedLayout.LINES else ("[\n{}\n]", ",\n\n")
    )
    write_landing_files(
        tmp_path,
        0,
        [template.format(separator.join(chunk)) for chunk in (texts[:70], texts[70:])],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        manifests_df = scan_manifest(spark, str(tmp_path / "manifests"))
        ingest_to_ledger(*read_landed_runs(manifests_df, str(tmp_path), layout), ledger)
    expected = [(i, f"c{i}") for i in range(120) if i % 3]
    assert_rows_equal(ledger.history.read().select("record_id", "card_id"), expected)


def test_single_file_feed_isolates_malformed_records(spark, tmp_path):
    malformed = [f"{card_json()},{card_json()}", '{"id": "a"', '"name": "b"}', None]
    rows = make_feed_rows(0, [card_json("b"), *malformed, card_json("a")])
    land_single_file_feeds(
        create_df(spark, "feed_records", rows[::-1]).repartition(3), str(tmp_path)
    )
    (file,) = get_data_file_mtimes(tmp_path)
    first, *middle, last = json.loads(file.read_text())
    assert (first["id"], middle, last["id"]) == ("b", malformed, "a")


def test_truncated_array_is_detected_without_reassembling_file(spark, tmp_path):
    write_landing_files(tmp_path, 0, [ARRAY[:-9]])
    records_df = scan_first_run(spark, tmp_path, FeedLayout.ARRAY).select("card_json")
    assert_rows_equal(records_df, [(None,)])
    assert "collect_list" not in get_physical_plan(records_df)


@pytest.mark.parametrize("limit", [0, json_arrays.MAX_BROADCAST_STRETCHES])
def test_raw_record_text_is_preserved_for_any_array_formatting(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(json_arrays, "MAX_BROADCAST_STRETCHES", limit)
    texts = [*EDGE_CASE_CARDS, '{"id": 1.50, "name": "]},{["}', json.dumps(card_json())]
    pretty_json = json.dumps(json.loads(card_json()), indent=2)
    files = [
        f"[{', '.join(texts)}]",
        "[\n{}\n]".format(",\n".join(texts)),
        f" [{pretty_json}] ",
        "[ ]",
    ]
    write_landing_files(tmp_path, 0, files)
    records = (
        scan_first_run(spark, tmp_path, FeedLayout.ARRAY).orderBy("position").collect()
    )
    assert [row.card_json for row in records] == [*texts, *texts, pretty_json]


def test_edge_case_cards_parse_identically_in_both_layouts(spark, tmp_path):
    append_input_file(tmp_path, "feed_records", make_feed_rows(0, EDGE_CASE_CARDS))
    cards_df = ingestion.scan_feed_files(spark, str(tmp_path)).select(
        "name", "usd_text"
    )
    assert_rows_equal(
        cards_df, [('{"z":"x","a":"y"}', "1.50"), *[("Red Bolt", "1.50")] * 3]
    )


def test_validation_accepts_duplicate_keys_and_rejects_trailing_text(spark):
    suffixes = ['],"x":[1', '],"content":[{}', '],"0":0}', ",null]", f",{card_json()}"]
    texts = [*EDGE_CASE_CARDS, *(card_json() + suffix for suffix in suffixes)]
    validated_df = validate_cards(
        create_df(spark, "feed_records", make_feed_rows(0, texts))
    )
    verdicts = validated_df.orderBy("record_id").select("verdict", "usd").collect()
    assert verdicts == [("kept", 1.5)] * 4 + [("malformed_json", None)] * len(suffixes)


def test_late_arriving_feed_is_ingested_exactly_once(spark, tmp_path, ledger):
    landing_dir = tmp_path / "landing"
    stream_args = [
        "stream",
        "--landing",
        str(landing_dir),
        "--ledger",
        str(tmp_path / "ledger"),
    ]
    write_landing_files(landing_dir, 0, [])
    assert [main(stream_args, spark), main(stream_args, spark)] == [0, 0]
    assert_rows_equal(ledger.run_states.read().select("state"), [("pending",)])
    assert not ledger.history.exists()
    write_landing_files(landing_dir, 0, [ARRAY])
    assert main(stream_args, spark) == 0
    mtimes_before = get_data_file_mtimes(ledger.history.path)
    write_landing_files(landing_dir, 1, [ARRAY[:40]])
    assert main(stream_args, spark) == 1
    assert get_data_file_mtimes(ledger.history.path) == mtimes_before
    assert_rows_equal(
        ledger.history.read().select("snapshot_ts", "card_id"),
        [(make_timestamp(0), "a")],
    )


def test_strict_stream_records_all_run_states_before_failing(spark, tmp_path, ledger):
    landing_dir = tmp_path / "landing"
    stream_args = [
        "stream",
        "--strict",
        "--landing",
        str(landing_dir),
        "--ledger",
        str(tmp_path / "ledger"),
    ]
    failed_runs = [run_row(0, feed_status=503), run_row(1, manifest_status=None)]
    land_statuses(
        create_df(spark, "fetch_runs", failed_runs), str(landing_dir / "statuses")
    )
    invalid_feed = f"[{card_json()}, 7]"
    unpriced_feed = f"[{card_json(usd=None)}]"
    for run_index, files in enumerate(
        [[ARRAY], [ARRAY], [invalid_feed], [unpriced_feed], [ARRAY], []]
    ):
        write_landing_files(landing_dir, run_index, files)
    assert main(stream_args, spark) == 1
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert main(stream_args, spark) == 0
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    states = [row.state for row in ledger.run_states.read().orderBy("run_ts").collect()]
    assert states == [
        "failed",
        "failed",
        "rejected",
        "no_prices",
        "ingested",
        "pending",
    ]
    assert_rows_equal(
        ledger.history.read().select("snapshot_ts", "card_id"),
        [(make_timestamp(4), "a")],
    )


@pytest.mark.parametrize("prices", [("1", "9"), ("9", "1")])
def test_catalog_deduplicates_cards_keeping_last_record(spark, tmp_path, prices):
    texts = [
        card_json("a", usd, released_at="soon", colors=["Amber"]) for usd in prices
    ]
    write_landing_files(tmp_path, 0, ["\n".join(texts)])
    card = "a", "Red Bolt", "007", "s1", "common"
    expected = (
        *card,
        {"usd": prices[1], "usd_foil": None, "eur": None},
        None,
        None,
        ["Amber"],
        None,
    )
    assert_rows_equal(
        build_catalog(create_df(spark, "feed_records", make_feed_rows(0, texts))),
        [expected],
    )
    assert_rows_equal(
        build_catalog(scan_first_run(spark, tmp_path, FeedLayout.LINES)), [expected]
    )


def test_builds_ledger_and_catalog_from_landing_files_only(
    spark, tmp_path, ledger, capsys
):
    landing_dir = tmp_path / "landing"
    stream_args = [
        "stream",
        "--landing",
        str(landing_dir),
        "--ledger",
        str(tmp_path / "ledger"),
    ]
    write_landing_files(landing_dir, 1, [ARRAY])
    main(stream_args, spark)
    mtimes_before = get_data_file_mtimes(tmp_path)
    write_landing_files(landing_dir, 0, [f"[{card_json('c', name='Old Relic')}, 7]"])
    main(stream_args, spark)
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    history_df = ledger.history.read().select("snapshot_ts", "card_id")
    assert_rows_equal(history_df, [(make_timestamp(1), "a"), (make_timestamp(0), "c")])
    assert_rows_equal(ledger.quarantine.read().select("raw_text"), [("7",)])

    catalog_path = str(tmp_path / "card_catalog.parquet")
    main(["catalog", "--landing", str(landing_dir), "--out", catalog_path], spark)
    main(["search", "--data", str(tmp_path), "relic"], spark)
    assert "Old Relic" in capsys.readouterr().out

"""End-to-end CLI tests covering ingestion, queries and the ledger-to-CSV round trip."""

from cardledger.cli import main
from cardledger.plans import audits_sql
from cardledger.sources.csv_log import read_csv_log
from cardledger.sources.ledger import Ledger
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    card_json,
    make_feed_rows,
    append_input_file,
    make_timestamp,
    run_row,
)


def run(spark, *args):
    return main([str(arg) for arg in args], spark)


def test_ingest_exit_code_reports_run_failure(spark, odd_dir, tmp_path):
    ingest_args = ["ingest", "--data", odd_dir, "--csv-log", tmp_path, "--run"]
    assert run(spark, *ingest_args, make_timestamp(45)) == 1
    assert run(spark, *ingest_args, make_timestamp(50)) == 0
    assert_rows_equal(
        read_csv_log(spark, str(tmp_path)).select("id", "usd"), [("c1", 7.0)]
    )


def test_stream_fails_on_rejected_feed_or_failed_download(spark, tmp_path):
    # The truncated record is synthetic.
    daily_fetches = [
        (200, [card_json()]),
        (200, ['{"id']),
        (503, []),
        (200, [card_json()]),
    ]
    exit_codes = []
    for day_offset, (http_status, payloads) in enumerate(daily_fetches):
        append_input_file(
            tmp_path, "fetch_runs", [run_row(day_offset, manifest_status=http_status)]
        )
        append_input_file(
            tmp_path, "feed_records", make_feed_rows(day_offset, payloads)
        )
        exit_codes.append(
            run(spark, "stream", "--data", tmp_path, "--ledger", tmp_path / "ledger")
        )
    assert exit_codes == [0, 1, 1, 0]


def test_ledger_round_trips_through_export_and_migration(spark, odd_dir, tmp_path):
    source_dir = tmp_path / "first"
    csv_dir = tmp_path / "log"
    target_dir = tmp_path / "second"
    run(spark, "stream", "--data", odd_dir, "--ledger", source_dir)
    run(
        spark,
        "import-lines",
        "--data",
        odd_dir,
        "--ledger",
        source_dir,
        "--source",
        "laptop",
    )
    run(
        spark,
        "replay",
        "--data",
        odd_dir,
        "--ledger",
        source_dir,
        "--run",
        make_timestamp(45),
    )
    run(spark, "export", "--ledger", source_dir, "--csv-log", csv_dir)
    run(spark, "migrate", "--csv-log", csv_dir, "--ledger", target_dir)
    original_df, migrated_df = (
        Ledger(spark, str(path)).history.read() for path in (source_dir, target_dir)
    )
    assert_rows_equal(
        original_df.select("source").distinct(), [("feed",), ("laptop",), ("catalog",)]
    )
    columns = ["snapshot_ts", "card_id", "usd"]
    assert_rows_equal(
        migrated_df.select(columns), original_df.select(columns).collect()
    )


def test_query_and_search_commands_output_results(spark, odd_dir, tmp_path, capsys):
    run(
        spark,
        "query",
        "price_coverage_totals",
        "--data",
        odd_dir,
        "--out",
        tmp_path / "out",
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, odd_dir, audits_sql.PRICE_COVERAGE_TOTALS)
    run(spark, "search", "--data", odd_dir, "slash", "100%")
    assert "(a_b)" in capsys.readouterr().out

"""Tests that the archive restores feeds losslessly and deduplicates record payloads."""

import pytest

from cardledger.cli import main
from cardledger.jobs.archive import FeedArchive
from cardledger.sources.partitioned import PartitionedTable
from tests.support import (
    FEED_URI,
    assert_rows_equal,
    get_data_file_mtimes,
    make_feed_rows,
    create_df,
    append_input_file,
    make_timestamp,
)

TEXTS = ["é", None, "bb", "é", "", "BB"]


def create_feed_records_df(spark, *feeds):
    return create_df(
        spark, "feed_records", [row for feed in feeds for row in reversed(feed)]
    )


def test_summary_uses_arrival_order_and_flags_only_identical_sequences_as_duplicates(
    spark, tmp_path
):
    archive = FeedArchive(spark, str(tmp_path))
    late_feed = make_feed_rows(0, TEXTS, landed_at=make_timestamp(9))
    on_time_feeds = (
        make_feed_rows(1, TEXTS),
        make_feed_rows(2, TEXTS[::-1]),
        make_feed_rows(3, TEXTS),
    )
    archive.add(
        create_feed_records_df(
            spark,
            late_feed,
            *on_time_feeds,
            make_feed_rows(4, [None]),
            make_feed_rows(5, [""])
        )
    )
    assert_rows_equal(
        archive.summary().drop("download_uri"),
        [
            (make_timestamp(0), 6, 8, 0, 0, make_timestamp(1)),
            (make_timestamp(1), 6, 8, 4, 6, None),
            (make_timestamp(2), 6, 8, 0, 0, None),
            (make_timestamp(3), 6, 8, 0, 0, make_timestamp(1)),
            (make_timestamp(4), 1, 0, 0, 0, None),
            (make_timestamp(5), 1, 0, 0, 0, None),
        ],
    )


def test_appends_new_and_extended_feeds_without_rewriting_files(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    output_path = str(tmp_path / "restored")
    archive_args = ["archive", "--data", str(tmp_path), "--archive", str(archive_dir)]
    append_input_file(tmp_path, "feed_records", make_feed_rows(0, TEXTS[:3]))
    main(archive_args, spark)
    mtimes_before = get_data_file_mtimes(archive_dir)
    main(archive_args, spark)
    assert get_data_file_mtimes(archive_dir) == mtimes_before
    append_input_file(
        tmp_path,
        "feed_records",
        make_feed_rows(0, TEXTS[3:], 3) + make_feed_rows(1, ["bb", "new"]),
    )
    main(archive_args, spark)
    assert mtimes_before.items() < get_data_file_mtimes(archive_dir).items()
    assert spark.read.parquet(str(archive_dir / "texts")).count() == 5

    feed_args = ["--run", make_timestamp(0).isoformat(), "--uri", FEED_URI]
    main(
        ["restore", "--archive", str(archive_dir), *feed_args, "--out", output_path],
        spark,
    )
    assert_rows_equal(spark.read.parquet(output_path), enumerate(TEXTS))
    summary_df = FeedArchive(spark, str(archive_dir)).summary()
    assert_rows_equal(
        summary_df["run_ts", "n_records", "n_new"],
        [(make_timestamp(0), 6, 4), (make_timestamp(1), 2, 1)],
    )


def test_interrupted_job_commits_no_feeds_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    archive = FeedArchive(spark, str(tmp_path))
    records_df = create_feed_records_df(spark, make_feed_rows(0, TEXTS))
    original_append = PartitionedTable.append

    def fail_before_final_write(table, *args, **kwargs):
        if table.path.endswith("feeds"):
            raise InterruptedError
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "append", fail_before_final_write)
        archive.add(records_df)
    with pytest.raises(LookupError):
        archive.restore(make_timestamp(0), FEED_URI)
    assert archive.add(records_df) == 1
    assert archive.restore(make_timestamp(0), FEED_URI).collect() == list(
        enumerate(TEXTS)
    )

"""Command-line interface. ``ingest`` and ``stream`` exit with 1 so schedulers detect failed runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.jobs import history, ingest
from cardledger.jobs.archive import FeedArchive
from cardledger.jobs.feed_files import read_landed_runs
from cardledger.jobs.retraining import retrain_on_ledger
from cardledger.operators.catalog import build_catalog, feed_positions
from cardledger.operators.manifests import DEFAULT_DATASET
from cardledger.operators.runs import filter_by_run, plan_runs, filter_planned_records
from cardledger.operators.service_search import search_pages
from cardledger.operators.snapshot import snapshot_to_log_rows, project_snapshot
from cardledger.plans import all_queries
from cardledger.session import build_session
from cardledger.sources.csv_log import read_csv_log, write_csv_log
from cardledger.sources.landing import FeedLayout, scan_manifest
from cardledger.sources.ledger import Ledger
from cardledger.sources.storage import Location
from cardledger.sources.tables import read_table, stream_table
from cardledger.streaming.ingest import ingest_landing_stream, ingest_stream

# A command returns True if any part of it failed; False or None means success.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]

_OPTIONS = {
    "data": {"help": "folder with the input tables"},
    "landing": {"help": "folder with downloaded manifests/ and feeds/"},
    "ledger": {"help": "folder of the history and quarantine tables"},
    "csv-log": {"help": "path of a CSV price log"},
    "archive": {"help": "folder of the archive of raw feeds"},
    "uri": {"help": "address that the feed was downloaded from"},
    "desk": {"help": "folder of the published forecasts and model decisions"},
    "out": {
        "help": "new Parquet folder for all rows; without it, the first rows are shown"
    },
    "run": {
        "type": datetime.fromisoformat,
        "help": "run time in UTC, such as 2025-08-21T08:00:50",
    },
    "dataset": {
        "default": DEFAULT_DATASET,
        "help": "type of the manifest entry to read",
    },
    "layout": {
        "type": FeedLayout,
        "choices": list(FeedLayout),
        "default": FeedLayout.ARRAY,
    },
    "strict": {
        "action": "store_true",
        "help": "fail a run on one faulty record, as for a CSV log",
    },
    "source": {"help": "a name for the log, to tell its rows from those of other logs"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardledger").setLevel(logging.INFO)
    return 1 if args.command(spark or build_session(args.master), args) else 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest one or all runs into a CSV log or into a ledger with a quarantine table."""
    inputs = _read_runs_and_records(spark, args)
    if args.csv_log:
        reports = ingest.ingest_snapshot(*inputs, args.csv_log, args.run, args.dataset)
    else:
        ledger = Ledger(spark, args.ledger)
        reports = ingest.ingest_to_ledger(
            *inputs, ledger, args.run, args.dataset, args.strict
        )
    return any(report.failed for report in reports)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest the data that landed since the last checkpoint into a ledger, then exit."""
    ledger = Ledger(spark, args.ledger)
    reports = []
    download_failed = False
    if args.landing:
        sink_args = ledger, f"{args.ledger}/checkpoints/landing", reports.append
        query = ingest_landing_stream(
            spark, args.landing, args.layout, *sink_args, args.strict
        )
    elif args.strict:
        raise SystemExit(
            "--strict needs --landing: a table may deliver a feed in several batches."
        )
    else:
        fetch_runs = read_table(spark, args.data, "fetch_runs")
        # A failed download produces no records, so the stream cannot detect it.
        download_failed = (
            plan_runs(fetch_runs).agg(F.max_by("failure", "run_ts")).first()[0]
        )
        sink_args = ledger, f"{args.ledger}/checkpoints/records", reports.append
        query = ingest_stream(
            stream_table(spark, args.data, "feed_records"), fetch_runs, *sink_args
        )
    query.awaitTermination()
    return bool(download_failed) or any(report.failed for report in reports)


def _run_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a card_catalog table from the feeds of one or all runs."""
    fetch_runs, records = _read_runs_and_records(spark, args)
    _write_or_show(
        build_catalog(
            filter_planned_records(plan_runs(fetch_runs, args.dataset), records)
        ),
        args.out,
    )


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one run in a ledger with the priced cards of the catalog."""
    catalog = read_table(spark, args.data, "card_catalog")
    history.replay_run(catalog, args.run, Ledger(spark, args.ledger))


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the price_log table, or a CSV log, into a ledger."""
    if args.csv_log:
        log = snapshot_to_log_rows(read_csv_log(spark, args.csv_log))
    else:
        log = read_table(spark, args.data, "price_log")
    history.migrate_log(
        log, Ledger(spark, args.ledger), args.source or history.LOG_SOURCE
    )


def _run_import_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the raw, possibly malformed lines of the csv_log_lines table into a ledger."""
    lines = read_table(spark, args.data, "csv_log_lines")
    history.import_log_lines(lines, args.source, Ledger(spark, args.ledger))


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a ledger's full history to a CSV log."""
    history_rows = Ledger(spark, args.ledger).history.read()
    write_csv_log(project_snapshot(history_rows, F.col("snapshot_ts")), args.csv_log)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new feeds of the feed_records table to an archive."""
    FeedArchive(spark, args.archive).add(read_table(spark, args.data, "feed_records"))


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore one feed's records from the archive in their original order."""
    _write_or_show(
        FeedArchive(spark, args.archive).restore(args.run, args.uri), args.out
    )


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the forecaster on a ledger and an optional price_log table, and publish forecasts."""
    legacy_log = read_table(spark, args.data, "price_log") if args.data else None
    retrain_on_ledger(Ledger(spark, args.ledger), args.desk, legacy_log)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the catalog by name, with optional set:, rarity:, type: and color: filters."""
    query = spark.range(1).toDF("query_id").withColumn("q", F.lit(" ".join(args.words)))
    positions = None
    if Location(spark, args.data).child("feed_records.parquet").exists():
        positions = feed_positions(read_table(spark, args.data, "feed_records"))
    results = search_pages(
        read_table(spark, args.data, "card_catalog"), query, positions=positions
    )
    _write_or_show(results.drop("query_id").orderBy("page", "pos"), args.out)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.out)


def _read_runs_and_records(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if args.landing:
        manifests = scan_manifest(spark, f"{args.landing}/manifests", args.run)
        return read_landed_runs(manifests, args.landing, args.layout, args.dataset)
    fetch_runs = read_table(spark, args.data, "fetch_runs")
    return filter_by_run(fetch_runs, args.run), read_table(
        spark, args.data, "feed_records"
    )


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(25, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardledger", description="Trading-card prices on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        """Register a subcommand and its options; ``a|b`` in ``required`` means exactly one of them."""
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for alternatives in required.split():
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in alternatives.split("|"):
                group.add_argument(f"--{option}", **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "ingest",
        _run_ingest,
        "data|landing csv-log|ledger",
        "run dataset layout strict",
    )
    add_command("stream", _run_stream, "data|landing ledger", "layout strict")
    add_command("catalog", _run_catalog, "data|landing", "run dataset layout out")
    add_command("replay", _run_replay, "data ledger run")
    add_command("migrate", _run_migrate, "data|csv-log ledger", "source")
    add_command("import-lines", _run_import_lines, "data ledger source")
    add_command("export", _run_export, "ledger csv-log")
    add_command("archive", _run_archive, "data archive")
    add_command("restore", _run_restore, "archive run uri", "out")
    add_command("retrain", _run_retrain, "ledger desk", "data")
    add_command("search", _run_search, "data", "out").add_argument("words", nargs="+")
    name_kwargs = {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    }
    add_command("query", _run_query, "data", "out").add_argument("name", **name_kwargs)
    return parser

"""Readers and writers for downloaded files in a landing directory.

Manifests are stored in ``run_id=<run>/`` and feeds in ``run_id=<run>/feed_id=<MD5 of the URI>/``.
A feed may consist of any number of files, all in the same layout. The runs' HTTP statuses may be
stored alongside, as JSON Lines with ``run_id``, ``manifest_status`` and ``feed_status``.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.json_text import decode_json
from cardledger.functions.stamps import parse_run_id, format_run_id, timestamp_literal
from cardledger.operators.skew import lookup_join
from cardledger.sources.frames import empty_frame
from cardledger.sources.json_arrays import SEPARATOR, split_json_arrays
from cardledger.sources.storage import Location
from cardledger.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from cardledger.workspace import materialize

FEED_KEY = ("run_ts", "download_uri")
TARGET_FILE_BYTES = 16 << 20

_FILE_KEY = ["run_id", "feed_id", "file_name"]
_STATUS_COLUMNS = ["manifest_status", "feed_status"]


class FeedLayout(StrEnum):
    """The layout of records within a feed file.

    ``ARRAY`` is any JSON array, including one on a single line. ``ARRAY_LINES`` requires one record
    per line, which is cheaper to read and limits corruption to the affected line, as in JSON
    ``LINES``. Large files are read in parallel in every layout.
    """

    ARRAY = "array"
    ARRAY_LINES = "array-lines"
    LINES = "jsonl"


def land_manifests(runs: DataFrame, path: str) -> None:
    """Write each run's ``manifest_body`` as one file in a landing directory."""
    manifests = runs.select(
        format_run_id(F.col("run_ts")).alias("run_id"), "manifest_body"
    )
    n_partitions = runs.sparkSession.sparkContext.defaultParallelism
    manifests.repartition(n_partitions, "run_id").write.partitionBy("run_id").mode(
        "append"
    ).text(path)


def land_statuses(runs: DataFrame, path: str) -> None:
    """Write each run's manifest and feed HTTP statuses. Call this before landing its manifest."""
    statuses = runs.select(
        format_run_id(F.col("run_ts")).alias("run_id"), *_STATUS_COLUMNS
    )
    statuses.write.json(path, mode="append")


def with_statuses(manifests: DataFrame, path: str) -> DataFrame:
    """Join the HTTP statuses stored under ``path``. Runs without a status record default to 200."""
    spark = manifests.sparkSession
    schema = "run_id string, manifest_status int, feed_status int"
    if not Location(spark, path).exists():
        return manifests.withColumns(dict.fromkeys(_STATUS_COLUMNS, F.lit(200)))
    statuses = spark.read.json(path, schema).distinct()
    runs = manifests.join(
        statuses, format_run_id(F.col("run_ts")) == F.col("run_id"), "left"
    )
    default_status = F.when(F.col("run_id").isNull(), 200)
    status_cols = {
        name: default_status.otherwise(F.col(name)) for name in _STATUS_COLUMNS
    }
    return runs.withColumns(status_cols).drop("run_id")


def scan_manifest(
    spark: SparkSession, path: str, run_ts: datetime | None = None
) -> DataFrame:
    """Read one run's manifest, or all, as ``run_ts`` and ``manifest_body`` (null if empty)."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    run_id = (
        spark.range(1).select(format_run_id(timestamp_literal(run_ts))).first()[0]
        if run_ts
        else "*"
    )
    return _read_text(spark, path, ["run_id"], [[run_id]], wholetext=True).select(
        parse_run_id(F.col("run_id")).alias("run_ts"),
        F.col("value").alias("manifest_body"),
    )


def stream_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest files as a stream, with the same columns as ``scan_manifest``."""
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
    files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    run_id = F.regexp_extract("_metadata.file_path", r"/run_id=([^/]+)/[^/]+$", 1)
    return files.select(
        parse_run_id(run_id).alias("run_ts"), F.col("value").alias("manifest_body")
    )


def describe_feeds(records: DataFrame) -> DataFrame:
    """Return one row per feed with its ``n_records`` and ``n_bytes``."""
    return records.groupBy(*FEED_KEY).agg(
        F.count("*").alias("n_records"),
        F.coalesce(F.sum(F.octet_length("card_json")), F.lit(0)).alias("n_bytes"),
    )


def land_feeds(
    records: DataFrame,
    feed_stats: DataFrame,
    path: str,
    layout: FeedLayout,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write records as feed files in a new landing directory. Malformed records are not repaired.

    ``feed_stats`` is ``describe_feeds(records)``, used to size array files to about ``file_bytes``.
    """
    # Replacing line breaks with tabs preserves validity: both are legal between JSON tokens and
    # illegal inside strings.
    text = F.col("card_json")
    for line_break in "\r\n":
        text = F.replace(text, F.lit(line_break), F.lit("\t"))
    text = F.when(F.btrim("card_json", F.lit(" \t\r\n")) != "", text).otherwise("null")
    partition_cols = [
        value.alias(name) for name, value in _feed_partition_columns().items()
    ]
    if layout == FeedLayout.LINES:
        writer = records.select(*partition_cols, text).write
    else:
        n_files = F.floor((F.col("n_bytes") + 5 * F.col("n_records")) / file_bytes) + 1
        json_array = F.concat(
            F.lit("["), F.array_join(F.collect_list(text), ",\n"), F.lit("]")
        )
        writer = (
            lookup_join(records, feed_stats, FEED_KEY)
            .groupBy(
                *partition_cols, F.pmod(F.xxhash64("record_id"), n_files).alias("file")
            )
            .agg(json_array)
            .drop("file")
            .write.option("maxRecordsPerFile", 1)
        )
    writer.partitionBy("run_id", "feed_id").text(path)


def land_single_file_feeds(records: DataFrame, path: str) -> None:
    """Write each feed in the service's format: one JSON array file, ordered by ``record_id``.

    Each file is written by a single task, which streams records from a sort that can spill to disk.
    A record that is not a JSON object is written as a string, so it remains one invalid record and
    does not corrupt adjacent ones.
    """
    text = F.col("card_json")
    record_id = F.col("record_id")
    partition_cols = _feed_partition_columns()
    quoted = F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))
    element = F.when(
        decode_json(text, "struct<id: string>").isNull(), quoted
    ).otherwise(text)
    id_bounds = records.groupBy(*FEED_KEY).agg(
        F.min(record_id).alias("first"), F.max(record_id).alias("last")
    )
    prefix = F.when(record_id == F.col("first"), "[").otherwise("")
    suffix = F.when(record_id == F.col("last"), "]").otherwise(",")
    lines = (
        lookup_join(records, id_bounds, FEED_KEY)
        .withColumns({**partition_cols, "line": F.concat(prefix, element, suffix)})
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, record_id)
    )
    lines.select(*partition_cols, "line").write.partitionBy(*partition_cols).mode(
        "append"
    ).text(path)


def scan_card_feed(
    spark: SparkSession, path: str, layout: FeedLayout, feeds: DataFrame
) -> DataFrame:
    """Read the landed records of ``feeds``, with its columns plus ``card_json`` and ``position``.

    ``card_json`` is the record's raw text in every layout, and ``position`` orders a feed's records
    by file name and position in the file. A zero-byte file, or an array file that is truncated or
    not an array, yields a null record, so a corrupt download fails validation instead of looking
    like an empty feed. Directories of other feeds are never listed.
    """
    partition_cols = _feed_partition_columns()
    requested_feeds = feeds.withColumns(partition_cols)
    separator = SEPARATOR if layout == FeedLayout.ARRAY else None
    partition_values = set(requested_feeds.select(*partition_cols).collect())
    lines = _read_text(
        spark, path, list(partition_cols), partition_values, lineSep=separator
    )
    if layout == FeedLayout.LINES or lines.isEmpty():
        records = _with_line_order(lines)
    elif layout == FeedLayout.ARRAY_LINES:
        records = _parse_array_lines(lines)
    else:
        sort_key = F.struct(
            F.lit(0).alias("file_block_start"), F.col("number").alias("line")
        )
        records = split_json_arrays(lines, _FILE_KEY).withColumn("place", sort_key)
    position = F.struct("file_name", "place.*").alias("position")
    records = lookup_join(records, requested_feeds, list(partition_cols))
    return records.select(*feeds.columns, F.col("value").alias("card_json"), position)


def assign_record_ids(records: DataFrame) -> DataFrame:
    """Set ``record_id`` to each record's zero-based index in its run's feed, by ``position``.

    ``records`` must be materialized, as it is read twice. Only the per-block counts are sorted.
    """
    block_key = ["run_ts", "file_name", "file_block_start"]
    size = F.col("size")
    flattened = records.select("*", "position.*")
    blocks = flattened.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.min("line").alias("first")
    )
    n_preceding = (
        F.sum(size).over(Window.partitionBy("run_ts").orderBy(*block_key[1:])) - size
    )
    offsets = blocks.select(*block_key, (n_preceding - F.col("first")).alias("shift"))
    with_offsets = lookup_join(flattened, offsets, block_key, "left")
    return with_offsets.withColumn("record_id", F.col("line") + F.col("shift")).select(
        *records.columns
    )


def _with_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``place`` sort key that preserves line order in a file, even across input splits."""
    line_id = F.monotonically_increasing_id().alias("line")
    return lines.select(
        *_FILE_KEY, "value", F.struct("file_block_start", line_id).alias("place")
    )


def _parse_array_lines(lines: DataFrame) -> DataFrame:
    """Strip array delimiters from each line, adding a null record per file that isn't one array."""
    line = F.btrim("value", F.lit(" \t"))
    opens_array = line.startswith("[")
    closes_array = line.endswith("]")
    has_comma = line.endswith(",")
    prefix_len = opens_array.cast("int")
    suffix_len = (closes_array | has_comma).cast("int")
    raw = line.cast("binary")
    body = F.substring(
        raw, prefix_len + 1, F.length(raw) - prefix_len - suffix_len
    ).cast("string")
    is_complete = (F.count_if(opens_array) == 1) & (F.count_if(closes_array) == 1)
    malformed = (
        lines.groupBy(*_FILE_KEY)
        .agg(is_complete.alias("whole"))
        .filter(~F.col("whole"))
        .drop("whole")
    )
    records = _with_line_order(lines.filter(F.trim(body) != "")).withColumn(
        "value", body
    )
    return records.unionByName(
        materialize(malformed, "broken_files"), allowMissingColumns=True
    )


def _feed_partition_columns() -> dict[str, Column]:
    return {"run_id": format_run_id(F.col("run_ts")), "feed_id": F.md5("download_uri")}


def _read_text(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    partition_values: Iterable[Sequence[str]],
    **options: str | bool | None,
) -> DataFrame:
    """Read text files from the partitions matching ``partition_values``, which may be globs.

    Zero-byte files, which Spark's scan would skip, yield a row with a null ``value``.
    """
    schema = ", ".join(f"{name} string" for name in ["value", *partition_cols])
    output_schema = f"{schema}, file_name string, file_block_start bigint"
    landing_dir = Location(spark, path)
    patterns = [
        "/".join(map("{}={}".format, partition_cols, values))
        for values in partition_values
    ]
    matched_patterns = [
        pattern for pattern in patterns if landing_dir.has_match(pattern)
    ]
    if not matched_patterns:
        return empty_frame(spark, output_schema)
    reader = spark.read.schema(schema).option("basePath", path)
    text_df = reader.text(
        [landing_dir.child(pattern).path for pattern in matched_patterns], **options
    )
    text_df = text_df.select("*", "_metadata.file_name", "_metadata.file_block_start")
    empty_file_rows = [
        (
            None,
            *(name.partition("=")[2] for name in parents[-len(partition_cols) :]),
            file_name,
            0,
        )
        for pattern in matched_patterns
        for *parents, file_name in (
            f.split("/") for f in landing_dir.empty_files(f"{pattern}/[!_.]*")
        )
    ]
    return (
        text_df.union(spark.createDataFrame(empty_file_rows, output_schema))
        if empty_file_rows
        else text_df
    )

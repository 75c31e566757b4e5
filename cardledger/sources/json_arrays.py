"""Split JSON array files of any size and formatting into their elements, in parallel.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string. Each
small chunk of the file is therefore summarized for both cases (starting inside or outside a
string), and prefix sums over the summaries give the parser state at the start of each chunk. Chunks
are then split independently at the top-level array delimiters, and only elements that span
multiple chunks are shuffled for reassembly.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.models.shipping import register_pickle_by_value
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize, staged

register_pickle_by_value(__name__)

# Line separator for reading the files. It occurs in every object and never in an escape sequence.
SEPARATOR = "}"
STRETCH_BYTES = 1 << 15
# Broadcast the prefix sums for up to this many chunks (about 50 MB) to avoid shuffling the text.
MAX_BROADCAST_STRETCHES = 250_000

_PLACE = ["file_block_start", "stretch"]
_STRETCH = "stretch long, text binary, n_quotes long, if_outside long, if_inside long"
_WHITE_SPACE = " \t\r\n"
_IS_MARK = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_CHANGE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


def split_json_arrays(segments: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return one row per element: the ``file_key`` columns, its raw ``value`` and its ``number``.

    ``segments`` is a text scan split on ``SEPARATOR``, with the ``file_key`` columns, ``value`` and
    ``file_block_start``. A file that is not exactly one complete array yields a single row with
    null ``value`` and ``number``. Validating each element's JSON is left to the caller.
    """
    fragments = _split_into_fragments(segments, file_key)
    malformed = materialize(
        fragments.filter(~_is_valid_fragment()).select(*file_key).distinct(),
        "broken_files",
    )
    if not malformed.isEmpty():
        fragments = lookup_join(fragments, malformed, file_key, "anti")
    index, part = F.col("index"), F.col("part")
    inner = fragments.filter(F.col("number").between(1, F.col("last") - 1))
    inner = inner.withColumn(
        "part", F.when(index > 0, F.substr(part, F.lit(2))).otherwise(part)
    )
    is_complete = index.between(1, F.col("n_cuts") - 1)
    element_key = [*file_key, "number", "last"]
    sorted_parts = F.sort_array(F.collect_list(F.struct(*_PLACE, "part")))["part"]
    reassembled = (
        inner.filter(~is_complete)
        .groupBy(*element_key)
        .agg(F.array_join(sorted_parts, ""))
    )
    elements = inner.filter(is_complete).select(*element_key, "part").union(reassembled)
    elements = elements.withColumn("value", F.btrim("part", F.lit(_WHITE_SPACE)))
    is_empty_array = (F.col("last") == 2) & (F.col("value") == "")
    elements = elements.filter(~is_empty_array).select(*file_key, "value", "number")
    return elements.unionByName(malformed, allowMissingColumns=True)


def _split_into_fragments(segments: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Split each chunk at top-level delimiters, returning one row per ``part``.

    ``number`` is the running count of delimiters in the file. Every part except the one with
    ``index`` 0 starts with its delimiter.
    """
    segments = segments.select(
        *file_key, "file_block_start", F.col("value").cast("binary")
    )
    schema = StructType([*segments.drop("value").schema, *StructType.fromDDL(_STRETCH)])
    chunk_key = [*file_key, *_PLACE]
    file_window = Window.partitionBy(*file_key)

    def exclusive_prefix_sum(column: Column) -> Column:
        return F.sum(column).over(file_window.orderBy(*_PLACE)) - column

    with staged(segments.mapInArrow(_summarize_chunks, schema), "stretches") as chunks:
        depth_delta = F.when(F.col("in_string") == 1, F.col("if_inside")).otherwise(
            F.col("if_outside")
        )
        states = chunks.withColumn(
            "in_string", exclusive_prefix_sum(F.col("n_quotes")) % 2
        )
        states = states.select(
            *chunk_key, "in_string", exclusive_prefix_sum(depth_delta).alias("depth")
        )
        parts = F.arrow_udf(_split_chunks, "array<binary>")(
            "text", "in_string", "depth"
        )
        join_hint = (
            "broadcast" if chunks.count() <= MAX_BROADCAST_STRETCHES else "shuffle_hash"
        )
        chunks_with_state = chunks.join(states.hint(join_hint), chunk_key)
        split_df = chunks_with_state.select(
            *chunk_key, parts.cast("array<string>").alias("parts")
        )
        split_df = materialize(
            split_df.withColumn("n_cuts", F.size("parts") - 1), "parts"
        )
    total_delimiters = F.sum("n_cuts").over(file_window).alias("last")
    counts = split_df.select(
        *chunk_key,
        exclusive_prefix_sum(F.col("n_cuts")).alias("first"),
        total_delimiters,
    )
    exploded_parts = F.posexplode("parts").alias("index", "part")
    fragments = split_df.join(counts.hint(join_hint), chunk_key).select(
        "*", exploded_parts
    )
    return fragments.withColumn("number", F.col("first") + F.col("index")).drop("parts")


def _is_valid_fragment() -> Column:
    """Check that a fragment is consistent with its file being one complete array.

    Reading appends a trailing ``SEPARATOR`` to each file.
    """
    number, part = F.col("number"), F.col("part")
    return (
        F.when(number == 0, F.btrim(part, F.lit(_WHITE_SPACE)) == "")
        .when(
            number == F.col("last"),
            part.rlike(rf"\A\][{_WHITE_SPACE}]*+\{SEPARATOR}\z"),
        )
        .otherwise(
            (F.col("index") == 0)
            | part.startswith(F.when(number == 1, "[").otherwise(","))
        )
    )


def _summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate segments into chunks and compute each chunk's quote count and depth delta.

    The delta is computed twice: for a chunk that starts outside a string, and inside one.
    """
    separator = SEPARATOR.encode()
    chunk_ids = itertools.count()
    for batch in batches:
        block_keys = batch.drop_columns("value")
        segments = batch["value"].fill_null(b"")
        end_offsets = np.cumsum(pc.binary_length(segments).to_numpy() + 1)
        is_chunk_start = np.diff(end_offsets // STRETCH_BYTES, prepend=-1) > 0
        for column in block_keys.columns:
            is_chunk_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        start_indices = np.flatnonzero(is_chunk_start)
        rows = []
        for chunk_segments in np.split(
            segments.to_numpy(zero_copy_only=False), start_indices[1:]
        ):
            text = separator.join(chunk_segments) + separator
            _, chars, n_quotes = _find_structural_chars(text)
            depth_deltas = (
                _DEPTH_CHANGE[chars[n_quotes % 2 == parity]].sum() for parity in (0, 1)
            )
            rows.append((next(chunk_ids), text, n_quotes[-1], *depth_deltas))
        output_batch = block_keys.take(start_indices)
        for field, values in zip(_STRETCH.split(", "), zip(*rows)):
            output_batch = output_batch.append_column(
                field.split()[0], pa.array(values)
            )
        yield output_batch


def _split_chunks(texts: pa.Array, in_strings: pa.Array, depths: pa.Array) -> pa.Array:
    """Split each chunk before the outermost brackets and before each top-level comma."""
    chunk_parts = []
    for text, in_string, depth in zip(
        *(array.to_pylist() for array in (texts, in_strings, depths))
    ):
        offsets, chars, n_quotes = _find_structural_chars(text)
        unquoted = n_quotes % 2 == in_string
        offsets = offsets[unquoted]
        chars = chars[unquoted]
        depth_deltas = _DEPTH_CHANGE[chars]
        level = depth + np.cumsum(depth_deltas) + (depth_deltas < 0)
        split_points = [
            0,
            *offsets[(level == 1) & (chars != ord('"'))].tolist(),
            len(text),
        ]
        chunk_parts.append(
            [text[start:end] for start, end in itertools.pairwise(split_points)]
        )
    return pa.array(chunk_parts, pa.list_(pa.binary()))


def _find_structural_chars(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find brackets, braces, commas and unescaped quotes.

    Returns their offsets, their byte values and the cumulative quote count at each.
    """
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_MARK.take(data))
    return offsets, data[offsets], np.cumsum(data[offsets] == ord('"'))

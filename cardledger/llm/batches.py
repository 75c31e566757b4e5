"""Convert columns between Spark and NumPy using Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardledger.llm.arrays import run_start_mask, lengths_to_offsets, segment_ids_at

# Sized so that a slice's working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Overhead added to each row's length, which also bounds the number of rows per slice.
ROW_BYTES = 512

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_hash() -> Column:
    """Return the hash of the sanitized text, the second column of ``ROW_KEY``."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of about ``size`` elements, on row boundaries."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths + ROW_BYTES)[:-1] // size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], size)
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    inputs: Sequence[Column] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute`` receives slices of ``inputs`` (the text by default) and returns the new columns by
    name. All other columns stay in the JVM, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_slice(columns: list[pa.Array]) -> pa.Array:
        outputs = compute(*columns)
        arrays = [pa.array(outputs[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(output_schema)
    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            [column[row_slice] for column in columns]
            for row_slice in iter_slices(columns[0], size)
        ]
        return pa.chunked_array(
            map(compute_slice, chunks), pa.struct(fields)
        ).combine_chunks()

    # Wrap the UDF in a generator expression so that filtering on its result doesn't evaluate it twice.
    result = F.inline(F.array(compute_batch(*(inputs or [sanitized_text()]))))
    return df.select(*columns_except(df, output_schema.names), result)


def columns_except(df: DataFrame, excluded_names: Sequence[str]) -> list[Column]:
    """Return all columns except ``excluded_names``, which must be given in lowercase."""
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def to_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a signed Spark long column as unsigned 64-bit hashes."""
    return column.to_numpy().view(np.uint64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def spans_to_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans by sequence, as ``(start, end)`` structs relative to the sequence start."""
    base_offsets = offsets[segment_ids_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))

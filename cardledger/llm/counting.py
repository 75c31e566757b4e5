"""Exact counts of 64-bit keys over all texts, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import run_start_mask
from cardledger.llm.batches import split_batches

MAX_BUFFERED_KEYS = 1 << 21

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


def count_keys(df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` extracted from slices of ``df``, with its count ``n``."""
    return (
        count_keys_partial(df, extract_keys).groupBy("key").agg(F.sum("n").alias("n"))
    )


def count_keys_partial(df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Like ``count_keys``, but return partial counts, so a key may have several rows to sum."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_batches(map(extract_keys, split_batches(batches))):
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    return df.mapInArrow(count_partition, "key long, n long")


def _count_batches(
    batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count keys across batches, flushing partial counts whenever a fixed-size buffer fills."""
    buffer, n_buffered = [], 0
    for keys in batches:
        buffer.append(np.unique(keys, return_counts=True))
        n_buffered += len(buffer[-1][0])
        if n_buffered > MAX_BUFFERED_KEYS:
            buffer = [_merge_counts(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered > MAX_BUFFERED_KEYS * 3 // 4:
                yield buffer.pop()
                n_buffered = 0
    if n_buffered:
        yield _merge_counts(buffer)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)

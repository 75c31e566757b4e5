"""Find candidate duplicate windows in a corpus without shuffling every window.

Documents are hash-partitioned once into blocks of a few megabytes, which all later steps reuse.
A window's *anchor* is its minimizer: the minimum hash among its shorter n-grams. Equal windows have
equal anchors, and adjacent windows usually share one. Only the anchors are counted across blocks.
A window whose anchor occurs once can't be a duplicate, so it is pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardledger.llm.arrays import (
    SortedHashIndex,
    run_start_mask,
    mix64,
    rolling_reduce,
    valid_window_mask,
)
from cardledger.llm.batches import ROW_BYTES, columns_except, to_hashes, sanitized_text

BLOCK_BYTES = 1 << 22
BLOCKS_PER_TASK = 64
CHUNK_SYMBOLS = 1 << 15


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows that share the same occurrence of an anchor."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(self.starts[index], self.n_windows[index], self.anchors[index])

    def totals(self, anchor_counts: pa.Table) -> np.ndarray:
        """Return the corpus-wide run count for each run's anchor, or 0 if the anchor is unique."""
        indices = SortedHashIndex(to_hashes(anchor_counts["key"])).find(self.anchors)
        return np.append(anchor_counts["total"].to_numpy(), 0)[indices]


def compute_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int
) -> Runs:
    """Group all windows of ``width`` symbols into runs. No run contains two equal windows."""
    ngrams_per_window = width - ngram_size + 1
    valid_mask = valid_window_mask(offsets, width)
    chunk_runs = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for chunk_start in range(0, len(valid_mask), CHUNK_SYMBOLS):
        chunk_mask = valid_mask[chunk_start : chunk_start + CHUNK_SYMBOLS]
        ngram_hashes = rolling_reduce(
            mix64(symbols[chunk_start : chunk_start + len(chunk_mask) + width - 1]),
            ngram_size,
        )
        anchors = rolling_reduce(ngram_hashes, ngrams_per_window, np.minimum)
        starts = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(chunk_mask)
            | (ngram_hashes[ngrams_per_window - 1 :] == anchors)
        )
        lengths = np.diff(starts, append=len(chunk_mask))
        is_valid = chunk_mask[starts]
        chunk_runs.append(
            (
                chunk_start + starts[is_valid],
                lengths[is_valid],
                anchors[starts[is_valid]],
            )
        )
    return Runs(*map(np.concatenate, zip(*chunk_runs)))


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into ``count`` blocks. All steps of a query reuse the same shuffle.

    Each step receives a block as a table of ``block``, ``doc_id``, ``text``, ``text_hash``, and the
    caller's other columns in ``row``.
    """

    rows: DataFrame
    count: int
    n_tasks: int

    @staticmethod
    def deal(docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition documents on id and text, so uneven sources and duplicates don't cause skew."""
        passthrough = F.struct(*columns_except(docs_df, ["text"])).alias("row")
        df = docs_df.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text"), passthrough
        )
        n_bytes = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        shuffle_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_blocks = max(n_bytes // block_bytes + 1, 2 * shuffle_partitions)
        df = df.withColumn("block", F.pmod(F.hash("doc_id", "text"), n_blocks))
        df = df.withColumn("text_hash", F.xxhash64("text"))
        n_tasks = max(n_blocks // BLOCKS_PER_TASK, shuffle_partitions)
        return Blocks(df.repartition(n_tasks, "block"), n_blocks, n_tasks)

    def apply(
        self, func: Callable[..., dict], schema: str, side_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with that block's rows of ``side_df`` if given.

        ``func`` returns the columns of ``schema`` by name, and a ``block`` column is appended.
        """
        return self._apply(func, StructType.fromDDL(schema), side_df)

    def finish(
        self, func: Callable[..., dict], schema: str, side_df: DataFrame
    ) -> DataFrame:
        """Like ``apply``, for a ``func`` that returns one row per document. Other columns pass through."""
        output_schema = StructType.fromDDL(schema)
        passthrough_field = self.rows.schema["row"]
        result_df = self._apply(
            lambda block, side_table: {**func(block, side_table), "row": block["row"]},
            StructType([*output_schema, passthrough_field]),
            side_df,
        )
        passthrough_names = (
            name
            for name in passthrough_field.dataType.names
            if name.lower() not in output_schema.names
        )
        return result_df.select(
            *(F.col("row")[name].alias(name) for name in passthrough_names),
            *output_schema.names
        )

    def recurring_anchors(self, compute_runs: Callable[[pa.Table], Runs]) -> DataFrame:
        """Return each ``block``'s duplicate anchors as ``key``, with their corpus-wide ``total``."""

        def count_anchors(block: pa.Table) -> dict:
            anchors, counts = np.unique(compute_runs(block).anchors, return_counts=True)
            return {"key": anchors.view(np.int64), "n": counts}

        return filter_duplicate_keys(
            self.apply(count_anchors, "key long, n long"), "key"
        )

    def _apply(
        self, func: Callable, schema: StructType, side_df: DataFrame | None
    ) -> DataFrame:
        schema = StructType(list(schema)).add("block", "integer")
        arrow_schema = pa.schema(list(to_arrow_type(schema)))

        def process_block(block: pa.Table, *side_tables: pa.Table) -> pa.Table:
            result = pa.table(func(block, *side_tables))
            result = result.append_column(
                "block", pa.repeat(block["block"][0], len(result))
            )
            return result.select(arrow_schema.names).cast(arrow_schema)

        grouped = self.rows.toDF(*self.rows.columns).groupBy("block")
        if side_df is None:
            return grouped.applyInArrow(lambda block: process_block(block), schema)
        cogrouped = grouped.cogroup(side_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_table: process_block(block, side_table), schema
        )


def filter_duplicate_keys(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key occurs more than once overall, replacing ``n`` with that ``total``.

    Counts are pre-aggregated per block, so even a hot key has at most one row per block.
    """
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts_df.withColumn("total", total).where(F.col("total") > 1).drop("n")

"""Find documents that contain a benchmark item, verbatim or within a small edit distance.

Texts are compared as word sequences, ignoring case and punctuation. Every window of every document
is CGK-embedded and looked up in LSH tables (see ``cgk``), and each collision is verified with the
exact edit distance. The documents are not shuffled. The benchmark is split into shards of bounded
size, and each shard's tables are sent to the tasks for one pass over the documents.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import cgk
from cardledger.llm.arrays import merge_spans, segment_ids_at
from cardledger.llm.batches import with_arrow_columns, text_hash, sanitized_text
from cardledger.llm.texts import tokenize_normalized
from cardledger.workspace import materialize

SHARD_BYTES = 1 << 22
# Per-item overhead counted towards the shard size, in addition to the item's text.
ITEM_BYTES = 64

_MATCHES_SCHEMA = (
    "matches array<struct<item_id:long,distance:long,start:long,end:long>>"
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """A search index over benchmark items: their ids, word hashes, edit limits and LSH tables."""

    item_ids: Sequence[int | None]
    words: np.ndarray
    offsets: np.ndarray
    max_edits: np.ndarray
    tables: Sequence[cgk.Table]

    @staticmethod
    def build(
        items: pa.Table, max_edit_ratio: float, target_recall: float
    ) -> "BenchmarkIndex":
        """Index the items that contain at least one word."""
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        items = items.filter(np.diff(tokenize_normalized(items["text"]).offsets) > 0)
        words = tokenize_normalized(items["text"])
        max_edits = (max_edit_ratio * np.diff(words.offsets) + 1e-9).astype(np.int64)
        item_arrays = words.hashes(), words.offsets, max_edits
        tables = cgk.build_lsh_tables(*item_arrays, target_recall) if len(items) else []
        return BenchmarkIndex(items["item_id"].to_pylist(), *item_arrays, tables)

    def search(self, texts: pa.Array) -> dict:
        """Return the closest match of each item in each text, breaking ties by position."""
        words = tokenize_normalized(texts)
        hashes, best_matches = words.hashes(), {}
        for item_idx, text_idx, start, end in self._candidates(hashes, words.offsets):
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            region = hashes[start:end].tolist()
            distance, match_end = find_closest_match(pattern, region)
            if distance <= self.max_edits[item_idx]:
                _, length = find_closest_match(pattern[::-1], region[:match_end][::-1])
                match_end += int(start - words.offsets[text_idx])
                match = distance, match_end - length, match_end
                best_matches[text_idx, item_idx] = min(
                    best_matches.get((text_idx, item_idx), match), match
                )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), match in sorted(best_matches.items()):
            matches[text_idx].append((self.item_ids[item_idx], *match))
        return {"matches": matches}

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield ``(item_idx, text_idx, start, end)`` for the spans around each LSH collision."""
        collisions = [table.collisions(hashes, offsets) for table in self.tables]
        items, window_starts = np.hstack([np.zeros((2, 0), np.int64), *collisions])
        for item_idx in np.unique(items):
            positions = window_starts[items == item_idx]
            length = self.offsets[item_idx + 1] - self.offsets[item_idx]
            text_idx = segment_ids_at(offsets, positions)
            max_length = length + self.max_edits[item_idx]
            bounds = np.clip(
                [positions - max_length, positions + 2 * max_length],
                offsets[text_idx],
                offsets[text_idx + 1],
            )
            starts, ends = merge_spans(*bounds, offsets)
            yield from (
                (item_idx, *span)
                for span in zip(segment_ids_at(offsets, starts), starts, ends)
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.1,
    target_recall: float = 0.95,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row for each row of ``docs`` and each ``benchmark`` item that it contains.

    A text contains an item if some span of its words is within an edit distance (insertions,
    deletions and substitutions) of ``max_edit_ratio`` times the item's word count. Verbatim matches
    are always found, and recall at the maximum distance is about ``target_recall``. The result has
    ``doc_id``, ``text_hash``, ``item_id``, ``distance``, and word offsets ``start`` and ``end``.

    Texts and items that are null or have no words never match. Duplicate items count once. Ids may
    be null or duplicated, and other columns are ignored.
    """
    hashed_docs = docs.select("doc_id", "text", text_hash())
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + ITEM_BYTES)).first()[0] or 0
    n_shards = n_bytes // shard_bytes + 1
    shard_matches = []
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = BenchmarkIndex.build(shard_items, max_edit_ratio, target_recall)
        search_results = with_arrow_columns(hashed_docs, index.search, _MATCHES_SCHEMA)
        matches = search_results.select("doc_id", "text_hash", F.inline("matches"))
        shard_matches.append(materialize(matches, "matches"))
    return functools.reduce(DataFrame.union, shard_matches)


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_distance`` per ``docs`` row."""
    row_key = F.struct("doc_id", "text_hash").alias("row")
    aggs = F.count("*").alias("n_items"), F.min("distance").alias("min_distance")
    match_stats = matches.distinct().groupBy(row_key).agg(*aggs)
    joined = (
        docs.select("doc_id", text_hash())
        .select(row_key)
        .join(match_stats, "row", "left")
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return joined.fillna(0, "n_items").select(
        "row.doc_id", contaminated, "n_items", "min_distance"
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not appear in the output of ``find_contamination``."""
    matched_keys = matches.select("doc_id", "text_hash").distinct()
    same_text = text_hash() == matched_keys["text_hash"]
    return docs.join(
        matched_keys,
        docs["doc_id"].eqNullSafe(matched_keys["doc_id"]) & same_text,
        "anti",
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best ``pattern`` match in ``text``.

    Uses the bit-vector algorithm of Myers (1999): the bits encode the deltas between adjacent
    cells in one column of the dynamic programming matrix.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        eq_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best

"""A MinHash LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

Each text has one label per tree, made of eight one-byte MinHash symbols. A tree is stored as a
sorted table of labels, which is a flattened prefix trie: a node is a run of labels with a common
prefix. Two texts are a candidate pair if they share a node in any tree, so shorter prefixes give
higher recall but more false positives.
"""

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    counts,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    segment_ids,
    rolling_reduce,
    valid_window_mask,
)
from cardledger.llm.batches import matrix_to_list_array, to_hashes
from cardledger.llm.texts import Texts

N_TREES = 32
MAX_DEPTH = 8

SIGNATURE_SCHEMA = (
    "digest binary, n_shingles long, labels array<long>, probe_depth long"
)

_PERMUTATIONS = mix64(np.arange(N_TREES * MAX_DEPTH)).astype(np.uint32) | 1


def compute_shingle_sets(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of lowercase ``width``-word shingles, and offsets.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = Texts.of(pc.utf8_lower(column)).words()
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = mix64(
        rolling_reduce(padded, width)[
            valid_window_mask(lengths_to_offsets(n_words + padding), width)
        ]
    )
    offsets = lengths_to_offsets(np.maximum(n_words + padding - width + 1, 0))
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles) | run_start_mask(segment_ids(offsets))
    return shingles[is_distinct], lengths_to_offsets(counts(is_distinct, offsets))


def signatures(width: int, threshold: float, texts: pa.Array) -> dict:
    """Compute the ``SIGNATURE_SCHEMA`` columns. Texts with equal shingle sets have equal digests.

    A text's *probe* is the smallest subset of its shingles that still meets the similarity
    threshold, so it is the hardest match to find. ``probe_depth`` is the length of the longest
    label prefix that the text and its probe share in any tree.
    """
    shingles, offsets = compute_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    probe_sizes = np.ceil(threshold * sizes).astype(np.int64)
    bounds = np.column_stack(
        [offsets[:-1], offsets[:-1] + np.minimum(probe_sizes, sizes - 1)]
    )
    values, bounds = shingles.astype(np.uint32) | 1, bounds[non_empty].ravel()
    minhashes = np.array(
        [np.minimum.reduceat(values * factor, bounds) for factor in _PERMUTATIONS]
    )
    labels, probe_labels = np.zeros((2, len(sizes), N_TREES), np.uint64)
    labels[non_empty] = _pack_tree_labels(
        np.minimum(minhashes[:, ::2], minhashes[:, 1::2])
    )
    probe_labels[non_empty] = _pack_tree_labels(minhashes[:, ::2])
    probe_depth = common_prefix_length(labels, probe_labels).max(axis=1)
    shingle_sets = np.split(shingles, offsets[1:-1])
    return {
        "digest": [
            hashlib.sha256(hashes).digest()[:16] if len(hashes) else None
            for hashes in shingle_sets
        ],
        "n_shingles": sizes,
        "labels": matrix_to_list_array(labels.view(np.int64)),
        "probe_depth": np.where(probe_sizes < sizes, probe_depth, MAX_DEPTH),
    }


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading symbols shared by each pair of labels."""
    limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    return MAX_DEPTH - np.searchsorted(limits, left ^ right, side="right")


def prefix_shift_bits(depth: int) -> int:
    """Return the right shift, in bits, that truncates a label to a prefix of length ``depth``."""
    return 8 * (MAX_DEPTH - depth)


def select_prefix_depth(
    signatures_df: DataFrame, threshold: float, target_recall: float
) -> int:
    """Return the greatest depth that reaches ``target_recall`` for pairs at the threshold.

    Both the theoretical recall and the recall measured on all texts' probes must meet the target.
    """
    probe_counts = dict(signatures_df.groupBy("probe_depth").count().collect())
    n_recalled = 0
    for depth in range(MAX_DEPTH, 0, -1):
        n_recalled += probe_counts.get(depth, 0)
        expected_recall = 1 - (1 - threshold**depth) ** N_TREES
        if expected_recall >= target_recall and n_recalled >= target_recall * sum(
            probe_counts.values()
        ):
            return depth
    raise ValueError(
        f"{N_TREES} trees can't reach a recall of {target_recall} at {threshold}."
    )


def find_shared_nodes(signatures_df: DataFrame, depth: int) -> DataFrame:
    """Explode ``labels`` into ``tree`` and ``node`` at ``depth``, dropping single-text nodes.

    The trees are range-partitioned evenly, so a skewed node is spread over many tasks. Leaves at
    batch boundaries are always kept, because their neighbours may be in another batch.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = to_hashes(batch["label"])
            same_node = np.pad(
                common_prefix_length(labels[:-1], labels[1:]) >= depth,
                1,
                constant_values=1,
            )
            yield batch.filter(same_node[:-1] | same_node[1:])

    leaves = signatures_df.select(
        "*", F.posexplode("labels").alias("tree", "label")
    ).drop("labels")
    sort_keys = "tree", "label", "doc_id"
    trees = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    node = F.shiftright("label", prefix_shift_bits(depth))
    return (
        trees.mapInArrow(drop_singletons, trees.schema)
        .withColumn("node", node)
        .drop("label")
    )


def _pack_tree_labels(minhashes: np.ndarray) -> np.ndarray:
    """Hash each MinHash value to one byte, and pack each column into one label per tree."""
    return np.ascontiguousarray(mix64(minhashes).astype(np.uint8).T).view(np.uint64)

"""Link documents by the Jaccard similarity of their word shingles, and cluster the linked ones.

Exact duplicates are collapsed first. An LSH forest generates candidate pairs among the distinct
texts, and each pair is verified exactly, only once, for the first tree in which its texts collide.

Pairs are never materialized as rows. Forest nodes with the same smallest member form a group, so
near-duplicates are shuffled once rather than once per tree. Each group is split into slices of
bounded size. A task compares two slices (a tile) by matrix multiplication and returns only each
text's link count and one edge that preserves connectivity. Pairs within a clique (see ``cliques``)
skip verification entirely.
"""

import contextlib
import itertools
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import lsh_forest
from cardledger.llm.arrays import segment_ids
from cardledger.llm.batches import (
    ROW_KEY,
    with_arrow_columns,
    text_hash,
    list_array_to_matrix,
    sanitized_text,
)
from cardledger.llm.cliques import build_clique_links, find_cliques
from cardledger.operators.identity import connected_components
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize, staged

# Approximate slice size in texts or in shingles, whichever limit is reached first.
SLICE_TEXTS = 256
SLICE_SHINGLES = 1 << 19
MATRIX_COLUMNS = 1 << 12

_TILE = ["leader", "first_slice", "second_slice"]
_LINKS = "doc_id long, text_hash long, n long, peer struct<doc_id:long,text_hash:long>"


def find_similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    target_recall: float = 0.9995,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their shingles of ``width`` lower-case words is
    at least ``threshold``. ``n_links`` counts the rows linked to a row, including duplicates, and
    ``class_id`` is the smallest id in its connected component. A pair exactly at the threshold is
    found with probability at least ``target_recall``, and exact duplicates are always found.

    A text shorter than ``width`` words is a single shingle. Rows with no words or a null id have no
    links. Rows that share an id are compared like any others, so a repeated row counts as a
    duplicate. Other columns are not read.
    """
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), text_hash()
    )
    compute_signatures = partial(lsh_forest.signatures, width, threshold)
    signatures = with_arrow_columns(
        hashed_docs, compute_signatures, lsh_forest.SIGNATURE_SCHEMA
    ).drop("text")
    signatures = signatures.withColumn(
        "digest", F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    )
    with contextlib.ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(staged(df, label))

        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, width, threshold, depth)

        signatures = stage(signatures, "signatures")
        texts = stage(_deduplicate_by_shingles(signatures), "texts")
        depth = lsh_forest.select_prefix_depth(texts, threshold, target_recall)
        leaves = lsh_forest.find_shared_nodes(
            texts.select(*ROW_KEY, "n_shingles", "labels"), depth
        )
        members = stage(_group_members_by_leader(stage(leaves, "leaves")), "members")
        candidates = texts.select(*ROW_KEY, "labels", "copies").join(
            members, ROW_KEY, "semi"
        )
        candidates = stage(
            candidates.join(hashed_docs.dropDuplicates(ROW_KEY), ROW_KEY), "candidates"
        )
        cliques = stage(
            find_cliques(members, candidates, width, threshold, SLICE_TEXTS), "cliques"
        )
        tiles = _tiles(
            members.join(cliques.drop("copies"), ROW_KEY, "left"), candidates
        )
        links = (
            tiles.groupBy(*_TILE)
            .applyInArrow(verify, _LINKS)
            .union(build_clique_links(cliques))
        )
        return materialize(
            _assign_classes(signatures, texts, stage(links, "links")), "classes"
        )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in their class, dropping duplicate rows."""
    join_keys = ["doc_id", f"text_hash_{uuid.uuid4().hex}"]
    keys_to_drop = (
        classes.filter(F.col("doc_id") != F.col("class_id"))
        .select(*ROW_KEY)
        .toDF(*join_keys)
    )
    distinct_docs = docs.withColumn(join_keys[1], text_hash()).dropDuplicates(join_keys)
    join_condition = [distinct_docs[name] == keys_to_drop[name] for name in join_keys]
    return distinct_docs.join(keys_to_drop, join_condition, "anti").drop(join_keys[1])


def _deduplicate_by_shingles(signatures: DataFrame) -> DataFrame:
    """Return the row with the smallest key per shingle set, with the row count as ``copies``."""
    first_row = F.min(F.struct(*ROW_KEY, "n_shingles", "labels", "probe_depth")).alias(
        "first"
    )
    grouped = signatures.filter(F.col("digest").isNotNull()).groupBy("digest")
    return grouped.agg(first_row, F.count("*").alias("copies")).select(
        "digest", "copies", "first.*"
    )


def _group_members_by_leader(leaves: DataFrame) -> DataFrame:
    """Return one row per text and ``leader``, the smallest id in a node that the text shares.

    ``trees`` is a bitmask of those nodes' trees, and ``company`` is the sum of their sizes.
    """
    aggs = F.min("doc_id").alias("leader"), F.count("*").alias("size")
    shared_nodes = leaves.groupBy("tree", "node").agg(*aggs).filter(F.col("size") > 1)
    return (
        lookup_join(leaves, shared_nodes, ["tree", "node"])
        .groupBy(*ROW_KEY, "n_shingles", "leader")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, tree)")).alias("trees"),
            F.sum("size").alias("company"),
        )
    )


def _tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each group member to every tile (pair of slices) that includes its slice.

    The group's largest clique fills the inner slices, which are paired only with outer slices.
    """
    load = F.sum(F.greatest("n_shingles", F.lit(SLICE_SHINGLES // SLICE_TEXTS))).alias(
        "load"
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    )
    inner_load = F.coalesce(largest_clique["load"], F.lit(0))
    clique_loads = members.groupBy("leader", "clique").agg(load)
    groups = clique_loads.groupBy("leader").agg(
        largest_clique["clique"].alias("inner_clique"),
        F.ceil(inner_load / SLICE_SHINGLES).alias("n_inner"),
        F.ceil((F.sum("load") - inner_load) / SLICE_SHINGLES).alias("n_outer"),
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    row_hash = F.xxhash64(*ROW_KEY)
    is_inner = F.col("clique") == F.col("inner_clique")
    slice_id = F.when(is_inner, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    n_tiles = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    tile_cols = {
        "first_slice": F.least("slice", "other"),
        "second_slice": F.greatest("slice", "other"),
    }
    return (
        lookup_join(members, groups.filter(n_outer > 0), ["leader"])
        .join(texts, ROW_KEY)
        .withColumn("slice", slice_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(tile_cols)
        .select(*_TILE, "slice", "trees", "clique", *texts.columns)
    )


def _verify_tile(tile: pa.Table, width: int, threshold: float, depth: int) -> pa.Table:
    """Return each linked text with its count of linked rows ``n`` and component root ``peer``."""
    tile = tile.sort_by("slice")
    n_first = np.count_nonzero(
        tile["slice"].to_numpy() == tile["first_slice"][0].as_py()
    )
    first_chunks, second_chunks = (
        np.split(rows, range(SLICE_TEXTS, len(rows), SLICE_TEXTS))
        for rows in np.split(np.arange(len(tile)), [n_first])
    )
    if tile["first_slice"][0] == tile["second_slice"][0]:
        chunk_pairs = itertools.combinations_with_replacement(first_chunks, 2)
    else:
        chunk_pairs = itertools.product(first_chunks, second_chunks)
    nodes = list_array_to_matrix(tile["labels"]) >> lsh_forest.prefix_shift_bits(depth)
    tree_masks = tile["trees"].to_numpy()
    copies = tile["copies"].to_numpy()
    clique_ids = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in chunk_pairs:
        collisions = nodes[left, None] == nodes[right]
        should_verify = tree_masks[left, None] >> collisions.argmax(axis=2) & 1 == 1
        should_verify &= ~in_clique[right] | (
            clique_ids[left, None] != clique_ids[right]
        )
        left_idx, right_idx = np.nonzero(
            collisions.any(axis=2) & should_verify & (left[:, None] < right)
        )
        pairs = np.stack([left[left_idx], right[right_idx]])
        pairs = pairs[:, _jaccard_similarities(tile["text"], pairs, width) >= threshold]
        np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
        roots = _union_pairs(roots, pairs)
    peers = tile.select(ROW_KEY).take(roots).to_struct_array()
    links = (
        tile.select(ROW_KEY).append_column("n", [n_links]).append_column("peer", peers)
    )
    return links.filter(n_links > 0)


def _jaccard_similarities(
    texts: pa.ChunkedArray, pairs: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of rows."""
    if not pairs.size:
        return np.zeros(0)
    rows = np.flatnonzero(np.bincount(pairs.ravel()))
    left, right = np.searchsorted(rows, pairs)
    shingles, offsets = lsh_forest.compute_shingle_sets(texts.take(rows), width)
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row_idx = segment_ids(offsets)[is_shared]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    n_common = np.zeros(len(left))
    n_columns = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_columns, MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(rows), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_block = (col_idx >= start) & (col_idx < start + MATRIX_COLUMNS)
        matrix[row_idx[in_block], col_idx[in_block] - start] = 1
        n_common += (matrix @ matrix.T)[left, right]
    sizes = np.diff(offsets)
    return n_common / (sizes[left] + sizes[right] - n_common)


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Apply union-find so that all rows connected by ``pairs`` have the same root."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _assign_classes(
    signatures: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select(F.struct(*ROW_KEY).alias("own"), "peer"))
    roots = roots.select("node.*", F.col("root.doc_id").alias("root"))
    n_links = F.col("copies") - 1 + F.coalesce("n", F.lit(0))
    text_classes = (
        texts.join(links.groupBy(*ROW_KEY).agg(F.sum("n").alias("n")), ROW_KEY, "left")
        .join(roots, ROW_KEY, "left")
        .select(
            "digest", F.coalesce("root", "doc_id").alias("root"), n_links.alias("n")
        )
    )
    class_id = F.coalesce("root", "doc_id").alias("class_id")
    joined = lookup_join(
        signatures.select(*ROW_KEY, "digest"), text_classes, ["digest"], "left"
    )
    return joined.select(*ROW_KEY, class_id, F.coalesce("n", F.lit(0)).alias("n_links"))

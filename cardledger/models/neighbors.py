"""Approximate nearest-neighbour search on price path correlation, without comparing all pairs.

For standardized paths, higher correlation means shorter distance. Cards are partitioned into cells
of nearby paths and first search one block of their own cell. That result bounds the distance to
any significantly better neighbour, so each card then probes only the cells within that radius.
The more cards there are, the more of them are resolved by the first step alone.

The partitioning tree sent to every task has a bounded size. An oversized cell is split by its own
subtree, which is fitted in a task and joined only to the cards that belong to or probe that cell.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardledger.models.cells import Cells
from cardledger.models.paths import WEEKS
from cardledger.models.shipping import register_pickle_by_value
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

register_pickle_by_value(__name__)

# Upper bounds on the size of one tree and of the sample it is fitted on.
MAX_DEPTH = 15
SAMPLE_PER_CELL = 16

# A cell is oversized if it needs more blocks than this.
MAX_BLOCKS = 2

BLOCKS_PER_MEETING = 32

# Small enough for a chunk's correlations with a block to fit in the CPU cache.
PATHS_AT_ONCE = 64

_TEAM = """
    cell bigint, home_cell bigint, home_block bigint, is_host boolean, ids array<string>,
    paths binary, to_beat array<double>"""
_PAIR = "card_id string, neighbor_id string, correlation double"


def find_nearest_neighbors(
    paths: DataFrame, k: int = 5, tolerance: float = 0.009, block_size: int = 2048
) -> DataFrame:
    """Return each card's ``k`` most correlated neighbours, ranked, with the exact ``correlation``.

    No neighbour is more than ``tolerance`` below the card's true k-th best; zero makes the search
    exact. Regardless of cell size, a task holds only a fixed multiple of ``block_size`` cards.
    """
    deduplicated, duplicate_pairs = _split_duplicate_paths(paths, k)
    cells = _fit_cells(deduplicated, block_size)
    locate_cell = F.pandas_udf(
        lambda column: pd.Series(cells.locate(np.stack(column))), "bigint"
    )
    assignments = materialize(
        deduplicated.withColumn("cell", locate_cell("path")), "cells"
    )
    subtrees = materialize(_fit_subtrees(assignments, block_size), "subtrees")
    has_oversized_cells = not subtrees.isEmpty()
    if has_oversized_cells:
        assignments = materialize(
            _reassign_to_subcells(assignments, subtrees), "subcells"
        )
    block_counts = _count_salts_per_cell(
        assignments, F.count("*") / block_size, "n_blocks"
    )
    blocks = lookup_join(assignments, block_counts, ["cell"])
    blocks = blocks.withColumn("block", _hash_salt("n_blocks", "card_id"))
    packed = blocks.groupBy("cell", "block").applyInPandas(
        lambda block: _pack_candidates_and_queries(block, cells, k, tolerance), _TEAM
    )
    if has_oversized_cells:
        with_subtrees = lookup_join(
            packed, subtrees.select("cell", "subtree"), ["cell"], "left"
        )
        packed = with_subtrees.mapInPandas(
            lambda batches: _route_queries_to_subcells(batches, tolerance), _TEAM
        )
    packed = lookup_join(materialize(packed, "teams"), block_counts, ["cell"])
    search_groups = _arrange_meetings(packed, BLOCKS_PER_MEETING * block_size)
    pairs = search_groups.applyInPandas(lambda group: _search_cell(group, k), _PAIR)

    rank_window = Window.partitionBy("card_id").orderBy(
        F.desc("correlation"), "neighbor_id"
    )
    return (
        pairs.unionByName(duplicate_pairs)
        .select(
            "card_id",
            F.row_number().over(rank_window).alias("rank"),
            "neighbor_id",
            "correlation",
        )
        .where(F.col("rank") <= k)
    )


def _split_duplicate_paths(paths: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Keep up to ``k + 1`` cards per distinct path, and pair each other duplicate with ``k`` of them.

    No card needs more neighbours with the same path, and a duplicate has no better match.
    """
    rounded_path = F.transform("path", lambda value: F.floor(value * 1e6 + 0.5))
    keyed = paths.withColumn("shape", rounded_path)
    row_number = F.row_number().over(Window.partitionBy("shape").orderBy("card_id"))
    retained = materialize(
        keyed.withColumn("place", row_number).where(F.col("place") <= k + 1), "shapes"
    )
    ids_by_path = retained.groupBy("shape").agg(
        F.sort_array(F.collect_list("card_id")).alias("ids")
    )
    duplicate_pairs = (
        lookup_join(keyed, ids_by_path.where(F.size("ids") > k), ["shape"])
        .where(F.col("card_id") > F.get("ids", k))
        .select("card_id", F.explode(F.slice("ids", 1, k)).alias("neighbor_id"))
    )
    return retained.select("card_id", "path"), duplicate_pairs.withColumn(
        "correlation", F.lit(1.0)
    )


def _fit_cells(paths: DataFrame, block_size: int) -> Cells:
    n_paths = paths.count()
    depth = _tree_depth(n_paths // block_size)
    sample_size = SAMPLE_PER_CELL << depth
    sample = (
        paths.sample(sample_size / max(n_paths, sample_size), seed=1)
        .select("path")
        .toArrow()["path"]
    )
    return Cells.from_sample(
        sample.combine_chunks().flatten().to_numpy().reshape(-1, WEEKS), depth
    )


def _tree_depth(n_blocks: int) -> int:
    return min(MAX_DEPTH, int(n_blocks).bit_length())


def _fit_subtrees(assignments: DataFrame, block_size: int) -> DataFrame:
    """Fit a serialized ``subtree`` for each oversized cell, using a sample of bounded size."""

    def fit_subtree(sample: pd.DataFrame) -> pd.DataFrame:
        cell = sample["cell"].iloc[0]
        n_parts = sample["n_parts"].iloc[0]
        subtree = Cells.from_sample(np.stack(sample["path"]), _tree_depth(n_parts))
        return pd.DataFrame([(cell, n_parts, subtree.pack())])

    cell_sizes = _count_salts_per_cell(
        assignments, F.count("*") / block_size, "n_parts"
    )
    oversized = lookup_join(
        assignments, cell_sizes.where(F.col("n_parts") > MAX_BLOCKS), ["cell"]
    )
    sample_size = SAMPLE_PER_CELL * F.least(2 * F.col("n_parts"), F.lit(1 << MAX_DEPTH))
    sample = oversized.where(
        F.pmod(F.xxhash64("card_id"), F.col("n_parts") * block_size) < sample_size
    )
    return sample.groupBy("cell").applyInPandas(
        fit_subtree, "cell bigint, n_parts bigint, subtree binary"
    )


def _subcell_id(cell: int, node: np.ndarray) -> np.ndarray:
    """Return an id for a subtree node that cannot collide with a cell id of the main tree."""
    return int(cell) << MAX_DEPTH + 1 | node


def _reassign_to_subcells(assignments: DataFrame, subtrees: DataFrame) -> DataFrame:
    def assign_subcells(cards: pd.DataFrame, subtree_row: pd.DataFrame) -> pd.DataFrame:
        paths = np.array(cards["path"].tolist()).reshape(-1, WEEKS)
        nodes = Cells.unpack(subtree_row["subtree"].iloc[0]).locate(paths)
        return cards[["card_id", "path"]].assign(
            cell=_subcell_id(subtree_row["cell"].iloc[0], nodes)
        )

    oversized = lookup_join(assignments, subtrees.drop("subtree"), ["cell"])
    salted_cards = oversized.select(
        "card_id", "path", "cell", _hash_salt("n_parts", "card_id")
    )
    salted_cards = salted_cards.toDF("card_id", "path", "cell", "part").groupBy(
        "cell", "part"
    )
    replicated_subtrees = subtrees.select("subtree", "cell", _explode_salts("n_parts"))
    replicated_subtrees = replicated_subtrees.toDF("subtree", "cell", "part").groupBy(
        "cell", "part"
    )
    reassigned = salted_cards.cogroup(replicated_subtrees).applyInPandas(
        assign_subcells, assignments.schema
    )
    return lookup_join(assignments, subtrees, ["cell"], "left_anti").unionByName(
        reassigned
    )


def _route_queries_to_subcells(
    batches: Iterator[pd.DataFrame], tolerance: float
) -> Iterator[pd.DataFrame]:
    """Route the queries for an oversized cell to only the subcells within their search radius."""
    for batch in batches:
        has_subtree = batch["subtree"].notna()
        yield batch[~has_subtree].drop(columns="subtree")
        for row in batch[has_subtree].itertuples():
            paths, origin = _unpack_paths(row.paths), (row.home_cell, row.home_block)
            probes = _iter_cell_probes(
                Cells.unpack(row.subtree), row.ids, paths, row.to_beat, tolerance
            )
            routed_rows = [
                (_subcell_id(row.cell, node), *origin, False, *queries)
                for node, *queries in probes
            ]
            yield pd.DataFrame(routed_rows, columns=batch.columns.drop("subtree"))


def _iter_cell_probes(
    cells: Cells,
    ids: np.ndarray,
    paths: np.ndarray,
    thresholds: np.ndarray,
    tolerance: float,
) -> Iterator[tuple]:
    """Yield each cell to probe, with its queries' ids, packed paths and correlation thresholds."""
    squared_radius = 2 * WEEKS * (1 - tolerance - thresholds)
    (active_rows,) = np.nonzero(squared_radius > 0)
    rows, target_cells = cells.within(paths[active_rows], squared_radius[active_rows])
    for cell, query_rows in pd.Series(active_rows[rows]).groupby(target_cells):
        yield cell, ids[query_rows], paths[query_rows].tobytes(), thresholds[query_rows]


def _pack_candidates_and_queries(
    block: pd.DataFrame, cells: Cells, k: int, tolerance: float
) -> pd.DataFrame:
    """Pack a block into one row of candidates (``is_host``) and one row of queries per cell to probe.

    A card probes a cell if it might contain a neighbour that exceeds the card's k-th best
    correlation within the block by more than ``tolerance``.
    """
    ids = block["card_id"].to_numpy()
    paths = np.stack(block["path"])
    home_cell = block["cell"].iloc[0]
    home_block = block["block"].iloc[0]
    thresholds = np.full(len(ids), -np.inf)
    packed_rows = [
        (home_cell, home_cell, home_block, True, ids, paths.tobytes(), thresholds)
    ]
    if len(ids) > k:
        *_, top_correlations = _top_k_matches(paths, paths, thresholds, k)
        thresholds = top_correlations.reshape(-1, k).min(axis=1)
    probes = _iter_cell_probes(cells, ids, paths, thresholds, tolerance)
    packed_rows += [
        (cell, home_cell, home_block, False, *queries) for cell, *queries in probes
    ]
    return pd.DataFrame(packed_rows)


def _arrange_meetings(teams: DataFrame, meeting_size: int) -> GroupedData:
    """Group each packed query row with every candidate block of its target cell.

    Groups are salted on ``meeting`` so that each holds about ``meeting_size`` cards.
    """
    salt_counts = _count_salts_per_cell(
        teams, F.sum(F.size("to_beat")) / meeting_size, "n_meetings"
    )
    teams = lookup_join(teams, salt_counts, ["cell"])
    candidates = (
        teams.where("is_host")
        .withColumn("block", F.col("home_block"))
        .withColumn("meeting", _explode_salts("n_meetings"))
    )
    queries = (
        teams.where(~F.col("is_host"))
        .withColumn("block", _explode_salts("n_blocks"))
        .withColumn("meeting", _hash_salt("n_meetings", "home_cell", "home_block"))
        .where(
            (F.col("cell") != F.col("home_cell"))
            | (F.col("block") != F.col("home_block"))
        )
    )
    return candidates.unionByName(queries).groupBy("cell", "block", "meeting")


def _search_cell(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """Find each query's top ``k`` candidates. For salt 0, also match the candidates to each other."""
    (candidates,) = group[group["is_host"]].itertuples()
    candidate_paths = _unpack_paths(candidates.paths)
    matches = []
    for packed in group.itertuples():
        if not packed.is_host or packed.meeting == 0:
            query_paths = (
                candidate_paths if packed.is_host else _unpack_paths(packed.paths)
            )
            rows, columns, correlations = _top_k_matches(
                query_paths, candidate_paths, packed.to_beat, k
            )
            matches.append(
                (packed.ids[rows], candidates.ids[columns], correlations.clip(-1, 1))
            )
    return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*matches)))))


def _top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return row, column and correlation of each query's top ``k`` candidates above its threshold."""
    scaled = np.ascontiguousarray(candidates.T / WEEKS)
    matches = []
    for start in range(0, len(queries), PATHS_AT_ONCE):
        chunk = slice(start, start + PATHS_AT_ONCE)
        correlations = queries[chunk] @ scaled
        if queries is candidates:
            np.fill_diagonal(correlations[:, chunk], -np.inf)
        (matched_rows,) = np.nonzero(correlations.max(axis=1) > thresholds[chunk])
        columns = np.argpartition(
            correlations[matched_rows], -min(k, len(candidates)), axis=1
        )[:, -k:]
        top_correlations = correlations[matched_rows[:, None], columns]
        rows, positions = np.nonzero(
            top_correlations > thresholds[start + matched_rows, None]
        )
        matches.append(
            (
                start + matched_rows[rows],
                columns[rows, positions],
                top_correlations[rows, positions],
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _unpack_paths(packed_paths: bytes) -> np.ndarray:
    return np.frombuffer(packed_paths).reshape(-1, WEEKS)


def _count_salts_per_cell(df: DataFrame, n_salts: Column, name: str) -> DataFrame:
    """Evaluate the aggregate ``n_salts`` per cell, rounded up, as column ``name``."""
    return df.groupBy("cell").agg(F.ceil(n_salts).alias(name))


def _hash_salt(n_salts_col: str, *keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.col(n_salts_col))


def _explode_salts(n_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_salts_col) - 1))

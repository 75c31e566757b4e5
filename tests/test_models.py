"""Tests that compare models with exact solutions against brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.models import neighbors
from cardledger.models.market_index import MAX_MATRIX_DAYS, market_index
from cardledger.models.neighbors import find_nearest_neighbors
from cardledger.models.paths import CLUSTERS_SCHEMA, cluster_paths, compute_weekly_paths
from cardledger.models.regimes import detect_price_regimes
from cardledger.plans import modelling
from cardledger.plans.common_sql import daily
from cardledger.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, day, create_df, make_log_row, run_sql

DAILY_SCHEMA = "card_id string, day date, usd double"
PATHS_SCHEMA = "card_id string, path array<double>"


def query_daily_rows(input_dir):
    return sorted(run_sql(input_dir, f"WITH {daily()} SELECT * FROM daily")[1])


def group_by_card(rows):
    return {
        card_id: list(card_rows)
        for card_id, card_rows in itertools.groupby(sorted(rows), lambda row: row[0])
    }


def standardize(values):
    return (values - np.mean(values)) / np.std(values)


def compute_least_squares_index(rows):
    card_ids = sorted({row[0] for row in rows})
    days = sorted({row[1] for row in rows})
    design_matrix = [
        [card_id == c for c in card_ids] + [date == d for d in days[1:]]
        for card_id, date, _ in rows
    ]
    effects = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([row[2] for row in rows])
    )[0]
    index = (100 * np.exp([0, *effects[len(card_ids) :]])).tolist()
    return [
        (date, sum(row[1] == date for row in rows), level)
        for date, level in zip(days, index)
    ]


def test_market_index_matches_least_squares_fit(spark, odd_dir):
    expected = compute_least_squares_index(query_daily_rows(odd_dir))
    assert_rows_equal(modelling.like_for_like_market_index(spark, odd_dir), expected)


@pytest.mark.parametrize("max_matrix_days", [MAX_MATRIX_DAYS, 0])
def test_market_index_chains_connected_days_and_is_null_for_disconnected_days(
    spark, max_matrix_days
):
    connected = [
        (f"c{n}", day(2 * (n + k)), 1.0 + n + k * k) for n in range(3) for k in range(3)
    ]
    disconnected = [("x", day(1), 1.0), ("x", day(20), 2.0), ("y", day(30), 3.0)]
    index_df = market_index(
        create_df(spark, DAILY_SCHEMA, connected + disconnected), max_matrix_days
    )
    assert_rows_equal(
        index_df,
        compute_least_squares_index(connected)
        + [(date, 1, None) for _, date, _ in disconnected],
    )


def compute_segmentation_cost(log_prices, bounds):
    return sum(
        0.5 + np.var(log_prices[a:b]) * (b - a) for a, b in itertools.pairwise(bounds)
    )


def test_regimes_match_brute_force_segmentation(spark):
    rng = random.Random(8)
    # A log-price step of exactly 1 produces many segmentations with equal cost.
    levels = [1.0, 1.0, math.e, math.e**2, math.e**0.8, math.e**1.6]
    rows = [
        (f"c{i}", day(3 * step), rng.choice(levels))
        for i in range(300)
        for step in range(rng.randint(1, 7))
    ]
    expected = []
    for card_id, card_rows in group_by_card(rows).items():
        log_prices, size = np.log([row[2] for row in card_rows]), len(card_rows)
        candidates = (
            breaks
            for n in range(size)
            for breaks in itertools.combinations(range(1, size), n)
        )
        costs = {
            (0, *breaks, size): compute_segmentation_cost(
                log_prices, (0, *breaks, size)
            )
            for breaks in candidates
        }
        best_bounds = next(
            bounds
            for bounds, cost in costs.items()
            if cost <= min(costs.values()) + 1e-9
        )
        expected += [
            (
                card_id,
                card_rows[a][1],
                card_rows[b - 1][1],
                b - a,
                math.exp(log_prices[a:b].mean()),
            )
            for a, b in itertools.pairwise(best_bounds)
        ]
    assert_rows_equal(
        detect_price_regimes(create_df(spark, DAILY_SCHEMA, rows)), expected
    )


def test_regimes_minimize_cost_on_long_series(spark, odd_dir):
    segments = group_by_card(modelling.price_regime_breaks(spark, odd_dir).collect())
    for card_id, card_rows in group_by_card(query_daily_rows(odd_dir)).items():
        log_prices, min_costs = np.log([row[2] for row in card_rows]), [0.0]
        for end in range(1, len(card_rows) + 1):
            min_costs.append(
                min(
                    min_costs[a] + compute_segmentation_cost(log_prices, (a, end))
                    for a in range(end)
                )
            )
        bounds = [
            0,
            *itertools.accumulate(segment.n_days for segment in segments[card_id]),
        ]
        assert bounds[-1] == len(card_rows)
        assert compute_segmentation_cost(log_prices, bounds) == pytest.approx(
            min_costs[-1]
        )


def compute_expected_paths(rows):
    last_day, paths = max(row[1] for row in rows), {}
    for card_id, card_rows in group_by_card(rows).items():
        weekly_closes = {(last_day - date).days // 7: usd for _, date, usd in card_rows}
        prices = [weekly_closes.get(weeks_back) for weeks_back in reversed(range(12))]
        if None not in prices and len(set(prices)) > 1:
            paths[card_id] = standardize(np.log(prices))
    return paths


def assert_neighbors(result_df, paths, tolerance):
    neighbors_by_card = group_by_card(result_df.collect())
    assert neighbors_by_card.keys() == (paths.keys() if len(paths) > 1 else set())
    for card_id, rows in neighbors_by_card.items():
        expected = {
            other_id: paths[card_id] @ path / 12
            for other_id, path in paths.items()
            if other_id != card_id
        }
        top_k = sorted(expected.values(), reverse=True)[:5]
        correlations = [row.correlation for row in rows]
        assert [row.rank for row in rows] == list(range(1, len(top_k) + 1))
        assert len({row.neighbor_id for row in rows}) == len(rows)
        assert correlations == pytest.approx(
            [expected[row.neighbor_id] for row in rows], abs=1e-9
        )
        assert correlations == sorted(correlations, reverse=True)
        assert correlations[-1] >= top_k[-1] - tolerance - 1e-9


def create_paths_df(spark, paths):
    return create_df(
        spark,
        PATHS_SCHEMA,
        [(card_id, path.tolist()) for card_id, path in paths.items()],
    )


@pytest.mark.parametrize(
    ("n_shapes", "n_copies"), [(0, 0), (1, 0), (4, 0), (1, 9), (400, 200)]
)
def test_neighbor_search_is_exact_with_zero_tolerance(
    spark, monkeypatch, n_shapes, n_copies
):
    monkeypatch.setattr("cardledger.models.neighbors.BLOCKS_PER_MEETING", 2)
    monkeypatch.setattr("cardledger.models.neighbors.MAX_DEPTH", 3)
    shapes = list(np.random.default_rng(9).normal(size=(n_shapes, 12)).cumsum(axis=1))
    paths = {
        f"c{n}": standardize(shape)
        for n, shape in enumerate(shapes + shapes[:1] * n_copies)
    }
    assert_neighbors(
        find_nearest_neighbors(
            create_paths_df(spark, paths), tolerance=0, block_size=32
        ),
        paths,
        0,
    )


def test_comparisons_per_card_stay_bounded_when_cells_overflow(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_DEPTH", 4)
    original_fn = neighbors._arrange_meetings
    blocks_per_card = []

    def record_blocks_per_card(groups_df, meeting_size):
        n_cards = F.size("ids")
        avg_blocks = F.sum(n_cards * F.col("n_blocks")) / F.sum(
            F.when(F.col("is_host"), n_cards)
        )
        blocks_per_card.append(groups_df.agg(avg_blocks).first()[0])
        return original_fn(groups_df, meeting_size)

    monkeypatch.setattr(neighbors, "_arrange_meetings", record_blocks_per_card)
    rng = np.random.default_rng(11)
    trends = rng.normal(size=(3, 12)).cumsum(axis=1)
    for n_cards in (500, 6000):
        shapes = rng.normal(size=(n_cards, 3)) @ trends
        paths = {f"c{n}": standardize(shape) for n, shape in enumerate(shapes)}
        find_nearest_neighbors(
            create_paths_df(spark, paths), tolerance=0, block_size=32
        )
    assert blocks_per_card[1] < 1.5 * blocks_per_card[0]


def test_similar_movers_are_within_tolerance(spark, data_dir):
    paths = compute_expected_paths(query_daily_rows(data_dir))
    assert_neighbors(modelling.similar_price_movers(spark, data_dir), paths, 0.01)


def test_weekly_paths_exclude_constant_and_incomplete_series(spark):
    rows = [("moves", day(n), 1.0 + n) for n in range(0, 90, 2)]
    rows += [("still", day(n), 0.1 if n > 3 else 5.0) for n in range(90)]
    rows += [("pauses", day(n), 1.0 + n) for n in range(90) if not 40 < n < 55]
    log_rows = [
        make_log_row(card_id, (date - day(0)).days, usd) for card_id, date, usd in rows
    ]
    (actual,) = compute_weekly_paths(create_df(spark, "price_log", log_rows)).collect()
    assert actual.path == pytest.approx(compute_expected_paths(rows)[actual.card_id])


def test_clusters_explain_most_path_variance(spark, data_dir):
    paths = compute_expected_paths(query_daily_rows(data_dir))
    rows = sorted(modelling.cluster_price_paths(spark, data_dir).collect())
    assert [row.card_id for row in rows] == list(paths)
    points = np.array(list(paths.values()))
    labels = np.array([row.cluster for row in rows])
    assert set(labels) <= set(range(8))
    distances = np.linalg.norm(
        points - [points[labels == label].mean(0) for label in labels], axis=1
    )
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert np.square(distances).sum() <= 0.4 * np.square(points - points.mean(0)).sum()


@pytest.mark.parametrize("n_cards", [0, 1, 3])
def test_identical_paths_are_stored_as_one_cluster(spark, tmp_path, n_cards):
    path = standardize(np.arange(12.0))
    clusters_table = VersionedTable(spark, str(tmp_path), CLUSTERS_SCHEMA)
    assignments_df = cluster_paths(
        create_paths_df(spark, {f"c{n}": path for n in range(n_cards)}), clusters_table
    )
    assert_rows_equal(
        assignments_df.select("cluster", "distance"), [(0, 0.0)] * n_cards
    )
    stored_clusters = [
        (row.n_cards, row.mean_path) for row in clusters_table.read().collect()
    ]
    assert stored_clusters == ([(n_cards, pytest.approx(path))] if n_cards else [])

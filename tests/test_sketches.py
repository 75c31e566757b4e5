"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from cardledger.plans import audits, prices
from cardledger.plans.common_sql import LOGGED_CTE
from tests.support import append_input_file, make_log_row, run_sql

EXACT_COUNTS_SQL = f"""
WITH {LOGGED_CTE}
SELECT ['set_week', 'set', 'week', 'total'][grouping(set_code, week) + 1], set_code, week,
    count(*), count(DISTINCT card_id), count(DISTINCT card_name)
FROM (SELECT *, date_trunc('week', day)::DATE AS week FROM logged WHERE set_code IS NOT NULL)
GROUP BY CUBE (set_code, week)
"""

ALL_PRICES_SQL = f"""
WITH {LOGGED_CTE}
SELECT set_code, date_trunc('month', day)::DATE, list(usd)
FROM logged WHERE set_code IS NOT NULL AND isfinite(usd) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a price log with high enough cardinality for the sketches to start approximating."""
    input_dir = tmp_path_factory.mktemp("crowded")
    rows = [
        make_log_row(f"c{n}", n % 10, n * 0.01, card_name=f"n{n // 3}")
        for n in range(60_000)
    ]
    rows.append(make_log_row(None, 0, 1.0, card_name=None, set_code="bare"))
    rows.append(make_log_row("", 0, 1.0, set_code=""))
    append_input_file(input_dir, "price_log", rows)
    return str(input_dir)


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_three_percent(spark, folder):
    exact = {row[:3]: row[3:] for row in run_sql(folder, EXACT_COUNTS_SQL)[1]}
    estimated = {
        row[:3]: row[3:]
        for row in audits.approx_distinct_cards(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (n_rows, *counts) in estimated.items():
        assert n_rows == exact[group][0]
        assert counts == pytest.approx(exact[group][1:], rel=0.03)


def test_quantiles_are_observed_prices_within_rank_error(spark, folder):
    prices_by_group = {
        row[:2]: np.array(row[2]) for row in run_sql(folder, ALL_PRICES_SQL)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in prices.approx_price_quantiles(spark, folder).collect()
    }
    assert estimated.keys() == prices_by_group.keys()
    for group, (n_rows, *quantiles) in estimated.items():
        usd = prices_by_group[group]
        assert n_rows == len(usd)
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles):
            assert quantile in usd
            assert (
                (usd < quantile).mean() - 0.002
                <= probability
                <= (usd <= quantile).mean() + 0.002
            )

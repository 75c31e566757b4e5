"""Tests that compare query results with their DuckDB reference SQL, where it is defined."""

import pytest

from cardledger.plans import all_queries
from cardledger.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_matches_sql,
    append_input_file,
    get_physical_plan,
    get_reference_sql,
)

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_matches_reference_sql(spark, query, input_dir):
    result_df = query(spark, input_dir)
    assert_matches_sql(result_df, input_dir, get_reference_sql(query))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_on_sample_tables(spark, data_dir, name):
    assert_matches_reference_sql(spark, QUERIES_WITH_REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_on_edge_cases_with_large_table_plan(
    spark, odd_dir, as_if_large, name
):
    assert_matches_reference_sql(spark, QUERIES_WITH_REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_to_csv_log",
        "scan_manifest_entries",
        "scan_feed_files",
        "replay_failed_run",
        "merge_price_logs",
        "list_value_by_week",
        "like_for_like_market_index",
        "estimate_unpriced_cards",
        "retrain_and_score_daily",
        "stream_price_alerts",
        "ingest_runs_as_they_land",
        "archive_raw_feeds",
        "convert_other_quotes",
        "collection_value_at_risk",
        "simulate_card_trades",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        append_input_file(tmp_path, table, [])
    assert all_queries()[name](spark, str(tmp_path)).collect() == []

"""Tests for physical plans and for large-data and skew code paths, forced on small inputs."""

import collections
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.jobs.history import migrate_log
from cardledger.operators import identity, series, skew
from cardledger.operators.quantiles import exact_quantiles
from cardledger.operators.skew import lookup_join, running_total
from cardledger.plans import all_queries, ingestion, prices
from cardledger.sources.partitioned import PartitionedTable
from cardledger.workspace import materialize, scratch_path, get_shared_dir, successive
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    day,
    create_df,
    make_log_row,
    get_physical_plan,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_between_aggregations(spark, as_if_large, how):
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(60_000, numPartitions=8).select("id", join_key.alias("key"))
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first_id"))
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    counts_df = joined_df.groupBy("key").agg(
        F.count("*"), *map(F.max, joined_df.columns)
    )
    assert min(counts_df.collect())[:3] == (-1, 30_000, 59_998)
    assert "skew=true" in get_physical_plan(counts_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, run bigint", ["run"])
    partition_key = F.when(F.col("id") < 30, F.col("id") % 3).otherwise(9)
    assert (
        table.append(
            spark.range(60_000, numPartitions=8).withColumn("run", partition_key)
        )
        == 60_000
    )
    assert len(get_data_file_mtimes(tmp_path / "run=9")) > 3


def test_distinguishes_clustered_from_scattered_keys(spark):
    df = spark.range(8000, numPartitions=8)
    assert skew.is_clustered(df.withColumn("run", F.floor(F.col("id") / 70)), "run")
    assert not skew.is_clustered(df.withColumn("run", F.col("id") % 100), "run")


@pytest.mark.parametrize(
    "query", [ingestion.validate_feed_records, ingestion.catalog_price_snapshot]
)
def test_row_level_transformations_do_not_shuffle(spark, as_if_large, odd_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, odd_dir))


def test_record_json_is_parsed_once(spark, as_if_large, odd_dir):
    assert (
        get_physical_plan(ingestion.validate_feed_records(spark, odd_dir)).count(
            "parseJson("
        )
        == 1
    )


def test_log_is_pruned_filtered_and_partially_aggregated_before_shuffle(
    spark, as_if_large, odd_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(prices.card_price_summary(spark, odd_dir))
    *later_stages, first_stage = plan.split("Exchange")
    assert len(later_stages) == 2
    assert "partial_max(struct(snapshot_ts" in first_stage
    assert "GreaterThan(usd,0.0)" in first_stage
    assert "ReadSchema: struct<stamp:string,card_id:string,usd:double>" in first_stage


@pytest.mark.parametrize(
    "name", ["top_weekly_movers", "top_cards_per_set", "search_with_latest_prices"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, as_if_large, odd_dir, name):
    plan_lines = get_physical_plan(all_queries()[name](spark, odd_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_running_totals_carry_across_range_partitions(spark):
    rng = random.Random(12)
    rows = [
        (rng.choice("aaaaabc"), position, rng.randrange(5)) for position in range(500)
    ]
    totals_by_key = collections.Counter()
    expected = []
    for key, position, weight in rows:
        expected.append((key, position, weight, totals_by_key[key]))
        totals_by_key[key] += weight
    weighted_df = create_df(spark, "k string, place int, n int", rows)
    totals_df = running_total(weighted_df, ["k"], ["place"], F.col("n"))
    assert_rows_equal(totals_df, [(*row, totals_by_key[row[0]]) for row in expected])


def test_quantiles_are_exact_for_groups_too_large_for_memory(spark):
    rng = np.random.default_rng(13)
    groups = {
        f"g{size}": rng.lognormal(size=size).round(2)
        for size in (1, 2, 7, 8, 100, 3001)
    }
    groups["flat"] = np.ones(500)
    rows = [(key, value) for key, values in groups.items() for value in values.tolist()]
    samples_df = create_df(spark, "k string, v double", rows)
    histogram_df = samples_df.groupBy("k", "v").agg(F.count("*").alias("n"))
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1.0}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            exact_quantiles(
                histogram_df, ["k"], "v", probabilities, [F.sum("n")], max_values=5
            ),
            [
                (
                    key,
                    len(values),
                    *np.quantile(values, list(probabilities.values())).tolist(),
                )
                for key, values in groups.items()
            ],
        )


def test_connected_components_converge_quickly_on_long_chains_and_hot_keys(
    spark, monkeypatch
):
    ids = [f"c{i:03d}" for i in range(300)]
    random.Random(14).shuffle(ids)
    chain_rows = [
        make_log_row(card_id, step, 1.0, collector_number=str(position + step))
        for position, card_id in enumerate(ids)
        for step in (0, 1)
    ]
    hot_key_rows = [
        make_log_row(f"x{i:03d}", 0, 1.0, collector_number="same") for i in range(500)
    ]
    edge_counts = []
    original_fn = identity._only_stars

    def record_edge_count(edges_df):
        edge_counts.append(edges_df.count())
        return original_fn(edges_df)

    monkeypatch.setattr(identity, "_only_stars", record_edge_count)
    groups_df = identity.identity_groups(
        create_df(spark, "price_log", chain_rows + hot_key_rows)
    )
    assert_rows_equal(
        groups_df.drop("card_id"), [("c000", 300)] * 300 + [("x000", 500)] * 500
    )
    assert len(edge_counts) < 15
    assert max(edge_counts) <= len(chain_rows + hot_key_rows)


def test_day_filter_prunes_ledger_partitions(spark, ledger):
    migrate_log(
        create_df(
            spark, "price_log", [make_log_row("a", n, 1.0 + n) for n in range(3)]
        ),
        ledger,
    )
    # Corrupt the first run's file so the read fails unless its partition is pruned.
    min(get_data_file_mtimes(ledger.history.path)).write_bytes(b"no Parquet")
    for get_prices in (series.daily_prices, series.observations):
        recent_df = get_prices(ledger.history.read()).filter(F.col("day") >= day(1))
        assert_rows_equal(recent_df.select("usd"), [(2.0,), (3.0,)])
        assert "PartitionFilters: []" not in get_physical_plan(recent_df)


def test_scratch_tables_are_written_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(get_shared_dir(spark) in path for path in materialized_df.inputFiles())
    mock_context = SimpleNamespace(master="yarn")
    mock_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=mock_context
    )
    assert get_shared_dir(mock_session) == "hdfs:///shared"


def test_iterative_checkpoint_deletes_previous_iteration(spark):
    with successive("steps") as checkpoint:
        first_df = checkpoint(spark.range(3))
        files = [Path(urlparse(path).path) for path in first_df.inputFiles()]
        assert checkpoint(first_df.union(first_df)).count() == 6
        assert files and not any(file.exists() for file in files)


def test_scratch_path_raises_on_cluster_without_shared_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context), "numbers")

"""Standardized weekly price paths and their k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import array_sum, total
from cardledger.operators.series import closing_prices, get_priced_date_range
from cardledger.sources.versioned import VersionedTable
from cardledger.workspace import materialize

WEEKS = 12
MIN_PATH_VARIATION = 1e-18
CLUSTERS_SCHEMA = "cluster int, n_cards bigint, mean_path array<double>"


def compute_weekly_paths(price_log: DataFrame) -> DataFrame:
    """Return each card's ``path``: its weekly closing log prices over the log's last twelve weeks.

    Paths are standardized to mean 0 and standard deviation 1. Cards with a missing week or a
    constant price are excluded.
    """
    _, last_day = get_priced_date_range(price_log)
    weeks_back = F.floor(F.datediff(F.lit(last_day), "day") / 7).alias("weeks_back")
    closes = closing_prices(price_log, weeks_back).filter(F.col("weeks_back") < WEEKS)
    closes = closes.withColumn("close", F.log("usd"))
    card_stats = closes.groupBy("card_id").agg(
        F.sort_array(F.collect_list(F.struct("weeks_back", "close")), asc=False).alias(
            "closes"
        ),
        F.avg("close").alias("mean"),
        F.stddev_pop("close").alias("deviation"),
        (F.min("close") < F.max("close")).alias("moves"),
    )
    path = F.transform(
        "closes.close", lambda close: (close - F.col("mean")) / F.col("deviation")
    )
    eligible = card_stats.filter((F.size("closes") == WEEKS) & F.col("moves"))
    return materialize(eligible.select("card_id", path.alias("path")), "paths")


def cluster_paths(
    paths: DataFrame, clusters_table: VersionedTable, k: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each card to one of ``k`` clusters and compute its distance to the centroid.

    Each cluster's mean path and size are published to ``clusters_table``.
    """
    week_columns = [F.col("path")[week] for week in range(WEEKS)]
    # K-means fails to initialize without at least two distinct paths.
    if (
        paths.agg(total(map(F.var_pop, week_columns))).first()[0] or 0.0
    ) < MIN_PATH_VARIATION:
        assigned = paths.withColumn("cluster", F.lit(0))
    else:
        vectors = paths.withColumn("features", array_to_vector("path"))
        assigned = (
            KMeans(k=k, seed=seed, predictionCol="cluster")
            .fit(vectors)
            .transform(vectors)
        )
    # The fitted centroids lag one iteration behind the final assignments, so recompute them.
    mean_path = F.array(*map(F.avg, week_columns))
    clusters_table.publish(
        assigned.groupBy("cluster").agg(
            F.count("*").alias("n_cards"), mean_path.alias("mean_path")
        )
    )
    squared_diffs = F.zip_with(
        "path", "mean_path", lambda value, mean: (value - mean) * (value - mean)
    )
    centroids = F.broadcast(clusters_table.read())
    return assigned.join(centroids, "cluster").select(
        "card_id", "cluster", F.sqrt(array_sum(squared_diffs)).alias("distance")
    )

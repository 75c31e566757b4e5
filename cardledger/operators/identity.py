"""Entity resolution for printings whose id or collector number changes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.series import (
    card_day_window,
    filter_valid_timestamps,
    filter_complete_rows,
)
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize, successive

_SLOT = ["set_code", "collector_number"]


def identity_groups(price_log: DataFrame) -> DataFrame:
    """Group the ids that ever shared a set and collector number, directly or transitively.

    Each id is linked only to the smallest id with the same key, which avoids linking all pairs.
    """
    valid_rows = filter_valid_timestamps(filter_complete_rows(price_log, "card_id"))
    card_keys = materialize(valid_rows.select("card_id", *_SLOT).distinct(), "slots")
    min_ids = card_keys.groupBy(*_SLOT).agg(F.min("card_id").alias("parent"))
    links = lookup_join(card_keys, min_ids, _SLOT).select(
        F.col("card_id").alias("node"), "parent"
    )
    roots = connected_components(links).withColumnRenamed("node", "card_id")
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("n_others")
    )
    members = (
        card_keys.select("card_id")
        .distinct()
        .join(roots, "card_id", "left")
        .select("card_id", F.coalesce("root", "card_id").alias("group_id"))
    )
    group_size = F.coalesce("n_others", F.lit(0)) + 1
    with_counts = lookup_join(members, non_root_counts, ["group_id"], "left")
    return with_counts.select("card_id", "group_id", group_size.alias("group_size"))


def stitch_series(daily_prices: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one daily price series per identity group, continuous across id changes.

    If several of a group's ids are priced on the same day, the id with the latest first price date
    is used; ties go to the greater id. ``n_ids`` counts the ids priced that day.
    """
    with_first_day = daily_prices.withColumn(
        "since", F.first("day").over(card_day_window())
    )
    newest_card = F.max(F.struct("since", "card_id", "usd"))
    return (
        with_first_day.join(groups, "card_id")
        .groupBy("group_id", "day")
        .agg(newest_card.alias("newest"), F.count("*").alias("n_ids"))
        .select("group_id", "day", "newest.card_id", "newest.usd", "n_ids")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``root``, the smallest node of its component. Roots are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of links never grows, and a chain converges in a
    number of iterations that is logarithmic in its length.
    """
    links = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        "node", "parent"
    )
    with successive("links") as checkpoint:
        links = checkpoint(links.filter(F.col("node") != F.col("parent")).distinct())
        while not _only_stars(links):
            links = checkpoint(_small_star_step(_large_star_step(links)))
        return materialize(links.withColumnRenamed("parent", "root"), "roots")


def _large_star_step(links: DataFrame) -> DataFrame:
    """Repoint each link from its parent to that parent's smallest parent, if it has one."""
    grandparents = _min_parent_per_node(links).withColumnRenamed("node", "parent")
    joined = lookup_join(links, grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star_step(links: DataFrame) -> DataFrame:
    """Keep each node's link to its smallest parent, and link its other parents to that one."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(links, _min_parent_per_node(links), ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _min_parent_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _only_stars(links: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a parent has another link."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()

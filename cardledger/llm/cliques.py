"""Resolve the links within dense clusters of near-duplicates using one comparison per text.

Jaccard distance is a metric, so by the triangle inequality all texts within half the maximum
distance of a pivot are linked to each other. Their links can be counted without comparing pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.batches import ROW_KEY, with_arrow_columns
from cardledger.llm.lsh_forest import compute_shingle_sets
from cardledger.operators.skew import lookup_join


def find_cliques(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    group_size_cutoff: int,
) -> DataFrame:
    """Return the texts that belong to a ``clique``, with their ``copies``. Cliques are disjoint.

    Each group larger than ``group_size_cutoff`` uses its most central text as the pivot: the one
    with the highest ``company`` (total size of its shared LSH forest nodes). Each text is compared
    with the most central pivot among its groups.
    """
    centrality = members.groupBy(*ROW_KEY).agg(F.sum("company").alias("company"))
    pivot_col = F.when(
        F.count("*") > group_size_cutoff, F.max(F.struct("company", *ROW_KEY))
    ).alias("pivot")
    scored_members = members.select(*ROW_KEY, "leader").join(centrality, ROW_KEY)
    pivots = scored_members.groupBy("leader").agg(pivot_col).dropna()
    clique_col = F.max("pivot")["text_hash"].alias("clique")
    assignments = (
        lookup_join(members, pivots, ["leader"]).groupBy(*ROW_KEY).agg(clique_col)
    )
    pivot_texts = texts.join(pivots.select("pivot.*"), ROW_KEY, "semi").select(
        "text_hash", "text"
    )
    pivot_texts = pivot_texts.toDF("clique", "pivot")
    pivot_pairs = lookup_join(texts.join(assignments, ROW_KEY), pivot_texts, ["clique"])

    def compute_similarity(*columns: pa.Array) -> dict:
        shingle_sets = (compute_shingle_sets(column, width) for column in columns)
        pairs = list(
            zip(
                *(
                    np.split(shingles, offsets[1:-1])
                    for shingles, offsets in shingle_sets
                )
            )
        )
        n_common = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return {
            "similarity": n_common
            / ([len(left) + len(right) for left, right in pairs] - n_common)
        }

    scored_pairs = with_arrow_columns(
        pivot_pairs,
        compute_similarity,
        "similarity double",
        [F.col("text"), F.col("pivot")],
    )
    clique_members = scored_pairs.filter(F.col("similarity") > (1 + threshold) / 2)
    return clique_members.select(*ROW_KEY, "copies", "clique")


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return, per text, the row count ``n`` of its clique's other texts and a shared ``peer``."""
    aggs = F.sum("copies").alias("total"), F.min(F.struct(*ROW_KEY)).alias("peer")
    joined = lookup_join(cliques, cliques.groupBy("clique").agg(*aggs), ["clique"])
    return joined.select(
        *ROW_KEY, (F.col("total") - F.col("copies")).alias("n"), "peer"
    )

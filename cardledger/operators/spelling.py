"""Fuzzy matching of user-entered names to catalog names within an edit distance of two.

To avoid a cross join, names are joined on signatures (blocking keys). Any two names within two
edits are guaranteed to share a signature, so no match is missed. The Levenshtein distance is
computed only for the resulting candidate pairs.

Long names that differ only in a short substring all share a signature. These oversized blocks are
split recursively by computing further signatures on that substring.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import evaluate_once
from cardledger.functions.text import normalize_name
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

MAX_EDITS = 2

# Deletion signatures are more selective, but their count grows quadratically with name length.
# Input names longer than this are split into a fixed number of segments instead.
SHORT_NAME_LENGTH = 32
NUM_SEGMENTS = 8

# A block is oversized if its input name count and catalog name count both exceed this threshold.
CROWDED_BLOCK_THRESHOLD = 4


def match_names(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the closest normalized catalog name and its edit ``distance`` for each ``typed_name``."""
    entries = entries.withColumn("typed", normalize_name(F.col("typed_name")))
    names = (
        catalog.select(
            normalize_name(F.col("card_name")).alias("name"), F.lit(True).alias("known")
        )
        .union(entries.select("typed", F.lit(False)))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.bool_or("known").alias("known"))
    )
    # Each name explodes into hundreds of signatures, so don't let input size set the parallelism.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = materialize(names.repartition(num_partitions, "name"), "names")
    catalog_names = names.filter("known").select("name")
    exact_matches = catalog_names.select("name", "name", F.lit(0)).toDF(
        "typed", "matched_name", "distance"
    )
    fuzzy_matches = _find_nearest_names(names)
    return lookup_join(
        entries, exact_matches.unionByName(fuzzy_matches), ["typed"], "left"
    ).drop("typed")


def candidate_pairs(names: DataFrame) -> DataFrame:
    """Pair each unmatched name (``typed``) with the ``known`` names that share a signature."""
    is_known = F.col("known")
    length = F.length("text")
    length_tolerance = F.when(is_known, MAX_EDITS).otherwise(0)
    texts = names.select(
        "name", "known", F.col("name").alias("text"), F.lit(0).alias("signature")
    )
    signature_dfs = []
    while True:
        signature_dfs.append(
            _deletion_signatures(
                texts.filter(length <= SHORT_NAME_LENGTH + length_tolerance)
            )
        )
        segmented = _segment_signatures(
            texts.filter(length > SHORT_NAME_LENGTH - length_tolerance)
        )
        min_side_count = F.least(F.count_if(is_known), F.count_if(~is_known)).alias(
            "size"
        )
        oversized_blocks = (
            segmented.groupBy("signature")
            .agg(min_side_count)
            .filter(F.col("size") > CROWDED_BLOCK_THRESHOLD)
        )
        oversized_blocks = materialize(oversized_blocks, "crowded")
        deduplicated = segmented.drop("text").distinct()
        signature_dfs.append(
            lookup_join(deduplicated, oversized_blocks, ["signature"], "left_anti")
        )
        if oversized_blocks.isEmpty():
            break
        texts = materialize(
            lookup_join(segmented, oversized_blocks, ["signature"], "left_semi"),
            "stretches",
        )
    signatures = functools.reduce(DataFrame.unionByName, signature_dfs)
    input_signatures = signatures.filter(~is_known).select(
        F.col("name").alias("typed"), "signature"
    )
    catalog_signatures = signatures.filter(is_known).select(
        F.col("name").alias("matched_name"), "signature"
    )
    # Force a sort-merge join: size estimates ignore the signature fan-out and may pick a broadcast.
    return input_signatures.join(catalog_signatures.hint("merge"), "signature").drop(
        "signature"
    )


def _find_nearest_names(names: DataFrame) -> DataFrame:
    return (
        candidate_pairs(names)
        .withColumn(
            "distance", evaluate_once(F.levenshtein("typed", "matched_name", MAX_EDITS))
        )
        .filter(F.col("distance") >= 0)
        .groupBy("typed")
        .agg(F.min(F.struct("distance", "matched_name")).alias("best"))
        .select("typed", "best.*")
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each text with up to two characters deleted. A position past the end is a no-op."""
    length = F.length("text")
    first_pos = F.col("first")
    second_pos = F.col("second")

    def is_repeated_char(pos: Column) -> Column:
        return (pos > 0) & (
            F.substring("text", pos, 1) == F.substring("text", pos + 1, 1)
        )

    # Deletions within a run of identical characters are equivalent, so delete only from its start.
    return (
        texts.withColumn("first", F.explode(F.sequence(F.lit(0), length)))
        .filter(~is_repeated_char(first_pos))
        .withColumn(
            "second", F.explode(F.sequence(F.least(first_pos + 1, length), length))
        )
        .filter((second_pos <= first_pos + 1) | ~is_repeated_char(second_pos))
        .select(
            "name",
            "known",
            _hash_excluding_ranges(
                first_pos, first_pos + 1, second_pos, second_pos + 1
            ),
        )
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Hash each text with every pair of segments excluded, as two edits affect at most two.

    Catalog texts are split into evenly sized segments. An edit can change a segment's length by one
    character, so input texts are expanded with every length delta for both excluded segments. The
    excluded characters become the new ``text``.
    """
    length_deltas = F.when(F.col("known"), F.lit([0])).otherwise(F.lit([-1, 0, 1]))
    first_idx = F.col("first")
    second_idx = F.col("second")
    first_delta = F.col("first_growth")
    total_delta = first_delta + F.col("second_growth")

    def segment_start(idx: Column) -> Column:
        return F.floor(idx * (F.length("text") - total_delta) / NUM_SEGMENTS).cast(
            "int"
        )

    start = segment_start(first_idx)
    end = segment_start(first_idx + 1) + first_delta
    next_start = segment_start(second_idx) + first_delta
    next_end = segment_start(second_idx + 1) + total_delta
    excluded_text = F.concat(
        _text_slice(start, end), _text_slice(next_start, next_end)
    ).alias("text")
    return (
        texts.withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 2)))
        )
        .withColumn(
            "second", F.explode(F.sequence(first_idx + 1, F.lit(NUM_SEGMENTS - 1)))
        )
        .withColumn("first_growth", F.explode(length_deltas))
        .withColumn("second_growth", F.explode(length_deltas))
        .select(
            "name",
            "known",
            excluded_text,
            _hash_excluding_ranges(start, end, next_start, next_end),
        )
        .distinct()
    )


def _hash_excluding_ranges(
    start: Column, end: Column, next_start: Column, next_end: Column
) -> Column:
    """Hash the current signature together with the text, excluding two character ranges."""
    included_ranges = [
        (F.lit(0), start),
        (end, next_start),
        (next_end, F.length("text")),
    ]
    return F.xxhash64(
        "signature", F.concat(*[_text_slice(*bounds) for bounds in included_ranges])
    ).alias("signature")


def _text_slice(start: Column, end: Column) -> Column:
    """Return the substring of ``text`` in the zero-based range ``[start, end)``."""
    return F.substring("text", start + 1, end - start)

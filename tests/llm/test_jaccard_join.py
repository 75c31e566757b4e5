"""Tests for the LSH forest Jaccard join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from cardledger.llm import jaccard_join, lsh_forest
from cardledger.llm.jaccard_join import deduplicate_by_class, find_similarity_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    jaccard_classes,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def get_similarity_classes(docs):
    return find_similarity_classes(docs).select("doc_id", "class_id", "n_links")


@pytest.mark.parametrize("slice_texts", [512, 4])
def test_links_and_classes_match_brute_force(spark, monkeypatch, slice_texts):
    monkeypatch.setattr(jaccard_join, "SLICE_TEXTS", slice_texts)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Too short",
        "too\tSHORT",
        *[generate_text(1, 80)] * 30,
    ]
    texts += [
        apply_random_edits(generate_text(1, 80), seed % 4, seed) for seed in range(70)
    ]
    texts += [
        apply_random_edits(generate_text(4, 250), seed % 40 % 7, seed % 40)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(2, 40)} {generate_text(seed, 25)}" for seed in range(10, 40)
    ]
    texts += [
        generate_text(3, 30_000),
        apply_random_edits(generate_text(3, 30_000), 200, 0),
    ]
    # A transitive chain with disjoint endpoints, then pairs at and just below the 0.8 threshold.
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 120, 8)]
    texts += [" ".join(unique_words[300 : 300 + n_words]) for n_words in (54, 44, 35)]
    rows = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    assert_rows_equal(
        get_similarity_classes(documents(spark, rows)), jaccard_classes(rows)
    )


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_TEXTS", 16)
    original_tiles = jaccard_join._tiles
    tile_row_counts = []
    words = generate_text(1, 400).split()

    def spy_tiles(members, texts):
        tile_row_counts.append(original_tiles(members, texts).count())
        return original_tiles(members, texts)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    near_duplicates = [
        " ".join([*words[: n % 400], f"new{n}", *words[n % 400 :]]) for n in range(1500)
    ]
    # The text with the smallest id links to all others but is too dissimilar to be in their clique.
    texts = [" ".join(words[:345]), *near_duplicates]
    actual = get_similarity_classes(documents(spark, enumerate(texts)))
    assert_rows_equal(
        actual, [(doc_id, 0, len(near_duplicates)) for doc_id in range(len(texts))]
    )
    assert tile_row_counts[0] < 2 * len(texts)


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 0)),
        (4, other_text),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    classes = find_similarity_classes(docs)
    expected = [(None, None, 0), (3, 3, 2), (3, 3, 2), (4, 3, 2), (4, 4, 0), (5, 5, 0)]
    assert_rows_equal(classes.drop("text_hash"), expected)
    deduplicated_df = deduplicate_by_class(docs, classes)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(None, text), (3, text), (4, other_text), (5, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert get_similarity_classes(documents(spark, [])).collect() == []


def test_probe_recall_matches_theoretical_collision_probability():
    texts = pa.array([generate_text(seed, 104) for seed in range(1500)])
    depths = lsh_forest.signatures(5, 0.6, texts)["probe_depth"]
    for depth in (4, 6, 8):
        expected = 1 - (1 - 0.6**depth) ** lsh_forest.N_TREES
        assert np.mean(depths >= depth) == pytest.approx(expected, abs=0.04)


def test_prefix_depth_decreases_until_target_recall_is_met(spark):
    deep_probes = spark.createDataFrame([(8,)] * 9, "probe_depth long")
    mixed_probes = spark.createDataFrame([(8,)] * 9 + [(3,)], "probe_depth long")
    assert lsh_forest.select_prefix_depth(deep_probes, 0.8, 0.99) == 8
    assert lsh_forest.select_prefix_depth(deep_probes, 0.8, 0.9995) == 6
    assert lsh_forest.select_prefix_depth(deep_probes, 0.5, 0.9995) == 2
    assert lsh_forest.select_prefix_depth(mixed_probes, 0.8, 0.99) == 3
    with pytest.raises(ValueError, match="recall"):
        lsh_forest.select_prefix_depth(deep_probes, 0.01, 0.99)

"""Tests that benchmark decontamination meets its target recall with no false positives."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm import cgk
from cardledger.llm.arrays import mix64
from cardledger.llm.decontamination import (
    BenchmarkIndex,
    find_closest_match,
    drop_contaminated,
    find_contamination,
    summarize_contamination,
)
from cardledger.llm.texts import tokenize_normalized
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    min_substring_edit_distance,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 2))
)
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    distance, end = find_closest_match(pattern, text)
    assert distance == min_substring_edit_distance(pattern, text)
    assert distance == min_substring_edit_distance(pattern, text[:end])


def test_cgk_embedding_matches_naive_random_walk():
    word_hashes = tokenize_normalized(pa.array([generate_text(0, 200)])).hashes()
    random_bits = mix64(word_hashes ^ mix64(np.array([7]))).tolist()
    positions_by_step = cgk.embed(word_hashes, 7, cgk.STEPS)
    for start in range(100):
        position = start
        for step in range(max(cgk.STEPS) + 1):
            assert (
                step not in positions_by_step
                or positions_by_step[step][start] == position
            )
            position += random_bits[position] >> step & 1


@pytest.mark.parametrize("n_words", [1, 3, 10, 20, 50, 200])
def test_meets_target_recall_at_max_edit_distance(n_words):
    items = [" ".join(f"w{item}x{n}" for n in range(n_words)) for item in range(20)]
    index = BenchmarkIndex.build(
        pa.table({"item_id": range(20), "text": items}), 0.1, 0.95
    )

    def measure_recall(n_edits):
        variants = [
            apply_random_edits(items[seed % 20], n_edits, seed) for seed in range(400)
        ]
        texts = [
            f"{generate_text(seed, 30)} {variant} {generate_text(-seed, 5)}"
            for seed, variant in enumerate(variants)
        ]
        return sum(map(len, index.search(pa.array(texts))["matches"])) / len(texts)

    assert measure_recall(0) == 1
    assert measure_recall(n_words // 10) >= 0.92


@pytest.mark.parametrize(
    ("n_words", "n_opening"), [(30, 15), (40, 20), (50, 25), (60, 30)]
)
def test_meets_target_recall_when_all_edits_are_in_prefix(n_words, n_opening):
    items = [[f"w{item}x{n}" for n in range(n_words)] for item in range(200)]
    benchmark = pa.table({"item_id": range(200), "text": list(map(" ".join, items))})
    texts = [
        " ".join(
            [
                apply_random_edits(" ".join(words[:n_opening]), n_words // 10, seed),
                *words[n_opening:],
            ]
        )
        for seed, words in enumerate(items * 5)
    ]
    matches = BenchmarkIndex.build(benchmark, 0.1, 0.95).search(pa.array(texts))[
        "matches"
    ]
    assert sum(map(len, matches)) / len(texts) >= 0.92


@pytest.mark.parametrize("shard_bytes", [1 << 22, 400])
def test_returns_expected_matches_with_edge_case_rows(spark, shard_bytes):
    item = generate_text(1, 30)
    other_item = generate_text(2, 40)
    words = item.split()
    rows = [
        (1, f"Two words: “{item.upper()}”!"),
        (2, " ".join([*words[:28], "changed", words[29], other_item])),
        (3, " ".join([*words[:5], *["changed"] * 4, *words[9:]])),
        (4, " ".join(words[:15])),
        (4, " ".join(words[15:])),
        *[(None, f"{generate_text(3, 50_000)} {other_item}")] * 2,
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = [(7, item), (7, item), (None, other_item), (8, None), (9, "?!")]
    benchmark = create_df(spark, "item_id long, text string", items)
    matches = find_contamination(docs, benchmark, shard_bytes=shard_bytes)
    trailing_matches = [(None, None, 0, 50_000, 50_040)] * 2
    assert_rows_equal(
        matches.drop("text_hash"),
        [(1, 7, 0, 2, 32), (2, 7, 1, 0, 30), (2, None, 0, 30, 70), *trailing_matches],
    )
    assert_rows_equal(
        drop_contaminated(docs, matches)["doc_id", "text"], rows[2:5] + rows[7:]
    )
    summary = summarize_contamination(docs, matches)
    assert summary.count() == len(rows)
    contaminated_df = summary.filter("contaminated").select(
        "doc_id", "n_items", "min_distance"
    )
    assert_rows_equal(
        contaminated_df, [(1, 1, 0), (2, 2, 0), (None, 1, 0), (None, 1, 0)]
    )

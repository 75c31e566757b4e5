"""Tests for suffix-array and phrase deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardledger.llm import suffix_dedup, suffix_index
from cardledger.llm.blocks import compute_anchor_runs
from cardledger.llm.phrase_dedup import remove_repeated_passages
from cardledger.llm.suffix_dedup import remove_earlier_matches
from cardledger.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    remove_repeated_spans,
    without_repeated_passages,
    words_of,
)
from tests.support import get_physical_plan


def generate_repetitive_texts() -> list[str | None]:
    passage = generate_text(1, 70)
    rng = random.Random(0)
    words = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        "ab" * 40_000,
        generate_text(2, 20_000) + passage,
    ]
    texts += [apply_random_edits(generate_text(3, 300), 3, seed) for seed in range(12)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 9)}"
        for seed in range(10, 70)
    ]
    texts += [
        "\n".join(words[rng.randrange(30) :][: rng.randrange(30, 45)])
        for _ in range(20)
    ]
    texts += ["".join(rng.choices(["a ", "é "], [30, 1], k=200)) for _ in range(10)]
    # These two halves would only form a duplicate if windows could cross document boundaries.
    texts += [
        generate_text(4, 16),
        " " + generate_text(5, 20),
        f"{generate_text(4, 16)} {generate_text(5, 20)}",
    ]
    return texts


def assert_matches_brute_force(spark, texts, width):
    result_df = remove_earlier_matches(
        documents(spark, enumerate(texts)), width
    ).orderBy("doc_id")
    actual = [(row.kept, list(map(tuple, row.removed))) for row in result_df.collect()]
    assert actual == remove_repeated_spans(texts, width)


@given(st.lists(st.text("ab", max_size=40), max_size=5), st.integers(3, 9))
def test_identical_windows_share_anchor_and_are_in_different_runs(texts, width):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    runs = compute_anchor_runs(np.frombuffer(data, np.uint8), offsets, width, 3)
    anchor_by_window = {}
    for start, n_windows, anchor in zip(runs.starts, runs.n_windows, runs.anchors):
        windows = {data[pos : pos + width] for pos in range(start, start + n_windows)}
        assert len(windows) == n_windows
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
    assert runs.n_windows.sum() == sum(max(len(text) - width + 1, 0) for text in texts)


def test_suffix_index_finds_earlier_matches_and_merges_levels_in_powers_of_two(
    monkeypatch,
):
    monkeypatch.setattr(suffix_index, "SCAN_SUFFIXES", 7)
    index = SuffixIndex(6)
    seen = set()
    rng = random.Random(0)
    for _ in range(13):
        text = bytes(rng.choices(b"\x00a\xff", k=60))
        expected = []
        for start in range(55):
            expected.append(text[start : start + 6] in seen)
            seen.add(text[start : start + 6])
        assert index.add(text, np.arange(55)).tolist() == expected
    assert [level.n_batches for level in index.levels] == [8, 4, 1]
    assert sum(len(level.suffixes) for level in index.levels) == len(seen)


@pytest.mark.parametrize("width", [100, 12])
def test_suffix_dedup_matches_brute_force(spark, width):
    assert_matches_brute_force(spark, generate_repetitive_texts(), width)


def test_suffix_dedup_is_unaffected_by_anchor_skew_and_batch_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_SHARES", {3: 0.32, 30: 0.84, np.inf: 1.0})
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 5000)
    assert_matches_brute_force(spark, generate_repetitive_texts(), 100)


def test_match_requires_full_window_and_may_split_multibyte_character(spark):
    shared_text = generate_text(1, 60, "ka lo mi nu")[:99]
    texts = [f"1{shared_text}é", f"2{shared_text}x", f"3{shared_text}è!"]
    result = (
        remove_earlier_matches(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [*texts[:2], "3!"]
    assert result[2].kept == b"3\xa8!"


def test_suffix_dedup_handles_edge_case_ids_and_preserves_extra_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (-5, text),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, text),
        (8, None),
    ]
    result = remove_earlier_matches(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (-5, ""),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, ""),
        (8, ""),
    ]
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.block, row.row, row["odd.name"]) for row in result} == {("mine",) * 3}


@pytest.mark.parametrize("window", [35, 3])
def test_phrase_dedup_matches_brute_force(spark, window):
    texts = generate_repetitive_texts()
    result = remove_repeated_passages(documents(spark, enumerate(texts)), window)
    result = result.orderBy("doc_id").collect()
    assert [row.text for row in result] == without_repeated_passages(texts, window)
    for row, text in zip(result, texts):
        n_removed = sum(span.end - span.start for span in row.removed)
        assert row.n_words == len(words_of(text)) == n_removed + len(words_of(row.text))


def test_phrase_dedup_handles_edge_case_ids_and_preserves_extra_columns(spark):
    rows = [
        (1, generate_text(1, 35)),
        (1, generate_text(1, 35)),
        (None, generate_text(2, 34)),
        (None, generate_text(2, 34)),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted((row.text, row.block) for row in result) == sorted(
        [("", "mine"), (generate_text(2, 34), "mine")] * 2
    )


@pytest.mark.parametrize("remove", [remove_earlier_matches, remove_repeated_passages])
def test_input_is_scanned_and_shuffled_once(spark, tmp_path, remove):
    documents(spark, enumerate([generate_text(1, 50)] * 2)).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize("remove", [remove_earlier_matches, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []

"""Fixtures that write synthetic corpus tables to temporary directories."""

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge-case texts with unique ids, null languages and labels, and conflicting column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 20, 60) for seed in range(30)),
    ]
    texts.append(generate_text(50, 30_000))
    docs = [
        (doc_id, text, [None, "en", "de", "xx"][doc_id % 4], None, None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id >= 20), doc_id % 2) for doc_id in range(60)] + [
        (None, 1, 1),
        (3, None, 0),
    ]
    benchmark_items = [
        (0, None),
        (1, ""),
        (None, generate_text(12, 60)),
        (None, generate_text(12, 60)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        docs,
        labels,
        benchmark_items,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])

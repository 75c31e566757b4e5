"""Tests that each pipeline stage applies its transformation and preserves clean documents."""

import pyarrow.parquet as pq

import corpus_pipeline
from cardledger.llm.queries import read_corpus_table
from cardledger.workspace import materialize
from tests.llm.corpora import jaccard_classes, remove_repeated_spans


def collect_stage_snapshots(spark, corpus_dir) -> list[dict]:
    """Return rows keyed by ``doc_id`` for the pipeline input and for each stage's output."""
    stage_dfs = [read_corpus_table(spark, corpus_dir)]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    return [
        {row.doc_id: row for row in df.orderBy("doc_id").collect()} for df in stage_dfs
    ]


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    raw, filtered, deduplicated, trimmed, decontaminated, encoded = (
        collect_stage_snapshots(spark, data_dir)
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert deduplicated.items() < filtered.items() < raw.items()
    classes = jaccard_classes([(doc_id, row.text) for doc_id, row in filtered.items()])
    assert deduplicated.keys() == {class_id for _, class_id, _ in classes}

    remaining_texts = remove_repeated_spans(
        (row.text for row in deduplicated.values()), 100
    )
    remaining_texts = {
        doc_id: kept_bytes.decode(errors="ignore")
        for doc_id, (kept_bytes, _) in zip(deduplicated, remaining_texts)
    }
    expected = {
        doc_id: (text, len(text))
        for doc_id, text in remaining_texts.items()
        if text.strip()
    }
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in trimmed.items()
    } == expected

    items = [
        row.text.lower()
        for row in read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, row in trimmed.items()
        if any(item in row.text.lower() for item in items)
    }
    assert contaminated_ids and decontaminated == {
        doc_id: row for doc_id, row in trimmed.items() if doc_id not in contaminated_ids
    }
    assert encoded.keys() == decontaminated.keys()
    assert all(
        row.round_trip_ok and row.n_tokens == len(row.token_ids)
        for row in encoded.values()
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, odd_corpus):
    *_, decontaminated, encoded = collect_stage_snapshots(spark, odd_corpus)
    assert {(row.score, row.kept, row.original) for row in decontaminated.values()} == {
        ("mine",) * 3
    }
    assert all(row.round_trip_ok for row in encoded.values())


def test_deduplication_stages_preserve_null_and_empty_texts(spark, odd_corpus):
    docs = read_corpus_table(spark, odd_corpus).filter("coalesce(text, '') = ''")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert sorted(stage(spark, docs, odd_corpus).collect()) == sorted(
            docs.collect()
        )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

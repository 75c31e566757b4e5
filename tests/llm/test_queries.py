"""Tests for the predefined queries on sample data, edge-case rows and empty tables."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardledger.llm import queries, queries_sql
from cardledger.llm.queries import read_corpus_table
from tests.llm.corpora import jaccard_classes, remove_repeated_spans
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from tests.support import assert_rows_equal

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.ngram_jaccard_join: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.toxicity: PREDICTION_SCHEMA,
    queries.quality_rules: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,perplexity:double",
    queries.byte_bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,"
    "decoded_sha256:string",
    queries.lm_scoring: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,"
    "lang_family:string",
    queries.benchmark_decontamination: "doc_id:bigint,contaminated:boolean,n_items:bigint,"
    "min_distance:bigint",
    queries.suffix_array_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.quality_classifier: PREDICTION_SCHEMA,
}


@pytest.fixture(params=["data_dir", "odd_corpus"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_texts(corpus_dir: str, table_name: str = "documents") -> list[tuple[int, str]]:
    ids, texts, *_ = (
        pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pydict().values()
    )
    return sorted(zip(ids, (text or "" for text in texts)), key=lambda row: row[0] or 0)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def share(df, condition) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS_SQL, id="rules"
        ),
        pytest.param(queries.lm_scoring, queries_sql.ADD_ONE_SCORES_SQL, id="scores"),
        pytest.param(
            queries.substring_dedup, queries_sql.DEDUPLICATED_WORDS_SQL, id="cut"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(statement)
        assert_rows_equal(
            query(spark, folder).select(expected.columns), expected.fetchall()
        )


def test_jaccard_join_matches_brute_force(spark, folder):
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, folder), jaccard_classes(read_texts(folder))
    )


def test_suffix_array_dedup_matches_brute_force(spark, folder):
    ids, texts = zip(*read_texts(folder))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, text, (kept_bytes, spans) in zip(
            ids, texts, remove_repeated_spans(texts, 100)
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, folder), expected)


def test_token_digests_match_tiktoken(spark, folder):
    encode = build_tiktoken_encoding(queries.load_default_vocabulary()).encode_ordinary
    expected = []
    for doc_id, text in read_texts(folder):
        token_ids = encode(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), sha256(packed), sha256(text.encode())))
    assert_rows_equal(queries.byte_bpe_round_trip(spark, folder), expected)


def test_flags_documents_containing_benchmark_items(spark, folder):
    items = [text.casefold() for _, text in read_texts(folder, "benchmark") if text]
    texts = [(doc_id, text.casefold()) for doc_id, text in read_texts(folder)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_decontamination(spark, folder)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_recalls"),
    [
        (queries.toxicity, "toxic", 3, 1, (0.98, 0.8)),
        (queries.quality_classifier, "quality", 5, 0, (0.9, 0.98)),
    ],
)
def test_classifiers_meet_min_recall_on_held_out_set(
    spark, data_dir, query, label, folds, fold, least_recalls
):
    rows = query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    for class_label, min_recall in enumerate(least_recalls):
        is_correct = [
            row.predicted == class_label
            for row in rows
            if row.held_out and row[label] == class_label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_language_id_meets_min_accuracy_on_held_out_set(spark, data_dir):
    result_df = queries.language_id(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    assert share(result_df.filter("held_out"), "lang = lang_pred") >= 0.98


@pytest.mark.parametrize(
    "query", [queries.toxicity, queries.quality_classifier, queries.language_id]
)
def test_returns_valid_probability_for_every_edge_case_row(spark, odd_corpus, query):
    scores = [row.score for row in query(spark, odd_corpus).collect()]
    assert len(scores) == len(read_texts(odd_corpus))
    assert all(0 <= score <= 1 for score in scores)

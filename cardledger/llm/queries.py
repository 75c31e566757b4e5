"""Predefined queries, each applying one operator to the full ``documents`` table in a directory.

Queries that train a model hold out one fold of the documents for evaluation and flag those rows in
the ``held_out`` column.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import byte_bpe
from cardledger.llm.decontamination import find_contamination, summarize_contamination
from cardledger.llm.examples import in_fold
from cardledger.llm.jaccard_join import find_similarity_classes
from cardledger.llm.kneser_ney import fit_ngram_model
from cardledger.llm.language_id import fit_language_id_model, identify_language
from cardledger.llm.lm_scoring import fit_corpus_model, score_documents
from cardledger.llm.phrase_dedup import remove_repeated_passages
from cardledger.llm.quality_classifier import QualityModel, fit_quality, score_quality
from cardledger.llm.quality_rules import apply_rules, with_quality_metrics
from cardledger.llm.suffix_dedup import remove_earlier_matches
from cardledger.llm.toxicity import fit_toxicity, score_toxicity
from cardledger.workspace import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return byte_bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "quality", in_fold(5, 0))
    return fit_quality(read_corpus_table(spark, data_dir), labels)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return find_similarity_classes(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and if it passes the rules."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    metrics = with_quality_metrics(docs, fit_ngram_model(docs)).drop("text", "lang")
    flagged = apply_rules(materialize(metrics, "measures"))
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return flagged.select(
        "doc_id", *base_columns, "kept", F.exp("log_perplexity").alias("perplexity")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return byte_bpe.round_trip(
        _texts(spark, data_dir), load_default_vocabulary(), packed=True
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a neural model and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_corpus_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    base_columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
    )
    return score_documents(docs, model).select(*base_columns, "base_score", "score")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_language_id_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_family"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs = _texts(spark, data_dir)
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return summarize_contamination(docs, matches)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte repeats of earlier text; return removal counts and a digest of the rest."""
    return remove_earlier_matches(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return removal counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(_texts(spark, data_dir))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", _n_removed(), digest)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good prose rather than junk."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(5, 0), MIN_QUALITY)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _n_removed() -> Column:
    total = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)

"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the directory of input tables. All
stages except the last preserve the input columns. The stages lower the session's Arrow batch size
(``ARROW_BATCH_BYTES_KEY``) unless it is already set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import byte_bpe
from cardledger.llm.decontamination import drop_contaminated, find_contamination
from cardledger.llm.jaccard_join import deduplicate_by_class, find_similarity_classes
from cardledger.llm.quality_classifier import score_quality
from cardledger.llm.queries import (
    MIN_QUALITY,
    load_default_vocabulary,
    train_quality_model,
    read_corpus_table,
)
from cardledger.llm.suffix_dedup import remove_earlier_matches
from cardledger.workspace import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are scored like any other, and duplicate rows get the same result.
    """
    _use_small_batches(spark)
    scored_df = score_quality(_with_original(docs), train_quality_model(spark, sf_dir))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("original.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with no words or a null id are not clustered. Identical rows are kept once.
    """
    _use_small_batches(spark)
    return deduplicate_by_class(docs, find_similarity_classes(docs))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus, and update ``n_chars`` if present.

    A document is dropped if only whitespace remains after removal. Documents with nothing removed
    pass through unchanged, even if their text is null or empty.
    """
    _use_small_batches(spark)
    # The original row is carried through the shuffle, so blank its text and keep only its nullness.
    blanked_row = F.col("original").withField("text", F.substring("text", 1, 0))
    deduped_df = remove_earlier_matches(
        _with_original(docs).withColumn("original", blanked_row)
    )
    is_modified = F.size("removed") > 0
    text = F.when(F.col("original.text").isNotNull(), F.col("text"))
    updated_row = F.col("original").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("original.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(updated_row.alias("original")).select("original.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain an item from the benchmark table in ``sf_dir``."""
    _use_small_batches(spark)
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark_df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether decoding reproduces its text.

    Null and empty texts produce no tokens.
    """
    _use_small_batches(spark)
    encoded_df = byte_bpe.round_trip(
        docs.select("doc_id", "text"), load_default_vocabulary()
    )
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, round_trip_ok.alias("round_trip_ok")
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size if unset, to reduce memory use.

    Several copies of each batch (64 MB by default) are held in the JVM and in each Python worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


def _with_original(docs: DataFrame) -> DataFrame:
    """Nest each input row in an ``original`` struct so that operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))

"""Flag documents that are short, repetitive, or perplexity outliers for their language.

Unusually high perplexity indicates garbled text; unusually low perplexity indicates boilerplate.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.batches import with_arrow_columns, to_hashes, sanitized_text
from cardledger.llm.kneser_ney import (
    NgramModel,
    language_key,
    score_texts,
    with_log_perplexity,
)
from cardledger.llm.text_statistics import BASE_COUNTS_SCHEMA, compute_base_counts
from cardledger.llm.texts import Texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Log-perplexity quartiles are exact to this many decimal places.
QUARTILE_DECIMALS = 2
# Floor on the interquartile range, so that small samples don't produce overly narrow bounds.
MIN_IQR = 0.4


def with_quality_metrics(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add or replace the ``compute_base_counts`` columns, ``log_perplexity`` and ``band``.

    ``band`` is the index of the row's ``lang`` among the model's languages; unseen languages share
    one index. Null text is treated as empty. Rows are measured independently, including duplicates.
    """
    languages = model.languages

    def compute_batch_metrics(column: pa.Array, language_keys: pa.Array) -> dict:
        texts = Texts.of(column)
        words = texts.words()
        band = languages.find(to_hashes(language_keys)) % (len(languages) + 1)
        return {**compute_base_counts(texts, words, words.hashes()), "band": band}

    schema = f"{BASE_COUNTS_SCHEMA}, band long"
    with_counts = with_arrow_columns(
        docs, compute_batch_metrics, schema, [sanitized_text(), language_key()]
    )
    return with_log_perplexity(with_counts, score_texts(docs, model))


def apply_rules(metrics: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the output of ``with_quality_metrics``.

    A document fails the base rules if it has fewer than 50 words, or more than half of its words
    are in repeated windows. Otherwise it is kept if its log-perplexity is within the inclusive
    bounds for its language. The bounds lie ``iqr_multiplier`` interquartile ranges beyond the
    quartiles of that language's documents that pass the base rules. Duplicates are counted once so
    that they can't skew the quartiles.

    ``metrics`` is evaluated twice.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    map_entries = []
    for band, q1, q3 in _compute_band_quartiles(metrics.filter(~base_failed)).collect():
        margin = iqr_multiplier * max(q3 - q1, MIN_IQR)
        map_entries += [F.lit(band), F.array(F.lit(q1 - margin), F.lit(q3 + margin))]
    bounds = F.create_map(*map_entries).cast("map<long, array<double>>")[F.col("band")]
    within_bounds = F.col("log_perplexity").between(bounds[0], bounds[1])
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_bounds}
    )


def _compute_band_quartiles(metrics: DataFrame) -> DataFrame:
    """Compute the first and third log-perplexity quartiles per band from a bounded histogram."""
    bucket = F.round("log_perplexity", QUARTILE_DECIMALS).alias("value")
    band_window = Window.partitionBy("band")
    cdf = F.sum("count").over(band_window.orderBy("value")) / F.sum("count").over(
        band_window
    )
    deduplicated = metrics.select("band", "log_perplexity").distinct()
    histogram = deduplicated.groupBy("band", bucket).count().withColumn("reached", cdf)
    quartiles = (
        F.min(F.when(F.col("reached") >= quantile, F.col("value")))
        for quantile in (0.25, 0.75)
    )
    return histogram.groupBy("band").agg(*quartiles)

"""Sample a bounded training set of labelled documents for a classifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string maps to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_per_class(df: DataFrame, max_per_class: int) -> DataFrame:
    """Sample up to ``max_per_class`` distinct rows per ``label``, with a 1-based ``rank``.

    Class sizes are estimated first, so only about as many rows as requested are shuffled, however
    large a class is. The sample is independent of row order and partitioning.
    """
    df = df.dropna(subset=["doc_id", "label"])
    class_sizes = (
        df.groupBy("label").agg(F.approx_count_distinct("doc_id")).take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"The labels name more than {MAX_CLASSES} classes.")
    if not class_sizes:
        return df
    fractions = [
        (label, _oversampling_fraction(max_per_class, size))
        for label, size in class_sizes
    ]
    fraction = F.create_map(*(F.lit(value) for pair in fractions for value in pair))[
        F.col("label")
    ]
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(_uniform_from_doc_id(), *df.columns)
    )
    sampled = df.filter(_uniform_from_doc_id() <= fraction).distinct()
    return sampled.withColumn("rank", rank).filter(F.col("rank") <= max_per_class)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` uniformly sampled ids.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, duplicate labels
    count once, and ids with conflicting labels are dropped. The sample is bounded and therefore
    safe to broadcast, which avoids shuffling the texts.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("doc_id", "label")
    )
    fraction = _oversampling_fraction(max_examples, valid_labels.count())
    sample = (
        valid_labels.filter(_uniform_from_doc_id() <= fraction)
        .orderBy(_uniform_from_doc_id(), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def _uniform_from_doc_id() -> Column:
    """Hash ``doc_id`` to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(F.col("doc_id").cast("long")) / 2.0**64 + 0.5


def _oversampling_fraction(sample_size: int, population_size: int) -> float:
    """Return a sampling fraction that yields at least ``sample_size`` ids with high probability."""
    return (1.5 * sample_size + 50) / max(population_size, 1)

"""A word n-gram model with modified Kneser-Ney smoothing, counted in Spark over all documents.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Tokens are keyed by language, so only the discounts are shared across languages.

Counts, continuation counts and discounts use the full corpus, and every word keeps its own
probability. Rare higher-order n-grams are pruned and their mass is redistributed to lower orders,
so the model stays normalised and garbled text doesn't look fluent just because it was trained on.

The model is stored as a weight table. An n-gram's ``gain`` is the log ratio of its last token's
probability to the backoff estimate, and ``backoff`` is the log of the mass left for lower orders.
A text's log-probability is the sum of these over its n-grams, wherever each one is looked up.
"""

import contextlib
import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import SortedHashIndex, run_start_mask, sums
from cardledger.llm.batches import (
    columns_except,
    split_batches,
    iter_slices,
    to_hashes,
    sanitized_text,
)
from cardledger.llm.ngram_counts import (
    counted_ngrams,
    pack,
    suffix_keys,
    sum_by_key,
    unpack,
    build_word_ngrams,
)
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize, short_lived_shuffles, staged

# Out-of-vocabulary words are modelled as a uniform distribution over this many words.
UNKNOWN_WORDS = 1_000_000
# Fallback discounts for counts of 0, 1, 2 and 3+, when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Weights are quantized to multiples of this, so sums don't depend on the order of addition.
WEIGHT_UNIT = 2.0**-26
MAX_FILTER_CELLS = 1 << 21
# Inputs that may need more lookups than this are scored in several passes to limit peak disk use.
PASS_LOOKUPS = 1 << 22
MAX_PASSES = 3
# Approximate number of weights a task holds in memory while serving lookups for its shard.
SHARD_WEIGHTS = 1 << 19

_UNPACKED_BYTES = 1 << 22
_SCORES = dict.fromkeys(["_text", "weight", "n_tokens"], pa.int64()) | {
    "unseen": pa.float64()
}
_SCORE_COLUMNS = "_text long, weight long, n_tokens long, unseen double"
_DEALT = {"shard": pa.int64(), "packed": pa.binary()}
_DEALT_COLUMNS = "shard long, packed binary"


def language_key() -> Column:
    """Return the hash of the ``lang`` column. Null is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string"))


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter with three bits per key. Saturation only adds false positives."""

    cells: np.ndarray

    SHIFTS = 46, 52, 58

    @staticmethod
    def of(df: DataFrame, n_keys: int) -> "KeyFilter":
        """Build a filter containing every ``key`` in ``df``."""
        cells = np.zeros(
            min(1 << (n_keys // 4).bit_length(), MAX_FILTER_CELLS), np.uint64
        )
        bits = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in KeyFilter.SHIFTS
        )
        cell = F.col("key").bitwiseAND(len(cells) - 1)
        indices, bitmasks = (
            df.groupBy(cell).agg(F.bit_or(F.expr(bits))).toArrow().columns
        )
        cells[indices.to_numpy()] = to_hashes(bitmasks)
        return KeyFilter(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present."""
        bits = functools.reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in self.SHIFTS)
        )
        return (
            self.cells.take((keys & len(self.cells) - 1).view(np.int64)) & bits == bits
        )


@dataclass(frozen=True)
class NgramModel:
    """A table of all n-gram weights, with the most frequent ones also held in memory.

    ``unseen`` holds the out-of-vocabulary log-probability for each of the ``languages``. The last
    element of both ``unseen`` and ``common_weights`` is the default for missing keys.
    """

    order: int
    languages: SortedHashIndex
    unseen: np.ndarray
    weights: DataFrame
    stored: KeyFilter
    common: SortedHashIndex
    common_weights: np.ndarray


def fit_ngram_model(
    docs: DataFrame, order: int = 3, min_count: int = 5, common_ngrams: int = 1_000_000
) -> NgramModel:
    """Fit the model on the ``text`` column, per language in ``lang``.

    The model keeps every word, and every higher-order n-gram that occurs at least ``min_count``
    times in its language, regardless of corpus size. At most ``common_ngrams`` weights are
    broadcast and the rest stay in a table; this cutoff does not affect the scores. Null texts are
    treated as empty.
    """
    corpus = docs.select(
        sanitized_text().alias("text"), language_key().alias("language")
    )
    with contextlib.ExitStack() as stack, short_lived_shuffles(docs.sparkSession):
        counts = stack.enter_context(counted_ngrams(corpus, order, min_count))
        languages, weights = _estimate_weights(
            counts,
            order,
            min_count,
            lambda df: stack.enter_context(staged(df, "level")),
        )
        weights = materialize(weights, "weights")
    # Safe to collect: k distinct counts require at least k (k + 1) / 2 n-gram occurrences.
    histogram = sorted(weights.groupBy("seen").count().collect(), reverse=True)
    raw_counts, bin_sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    count_cutoff = int(raw_counts[np.cumsum(bin_sizes) > common_ngrams].max(initial=0))
    common = (
        weights.filter(F.col("seen") > count_cutoff).select("key", _weight()).toArrow()
    )
    with short_lived_shuffles(docs.sparkSession):
        key_filter = KeyFilter.of(weights, int(bin_sizes.sum()))
    return NgramModel(
        order,
        SortedHashIndex(to_hashes(languages["context"])),
        np.log(np.append(languages["uniform"].to_numpy(), 1) / UNKNOWN_WORDS),
        weights,
        key_filter,
        SortedHashIndex(to_hashes(common["key"])),
        np.append(common["weight"].to_numpy(), 0),
    )


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Compute ``log_perplexity`` for each distinct (``text``, ``lang``) pair, keyed by its hash.

    This is the mean negative natural log-probability of the words and the end-of-text token. For
    a language absent from the training data, every token is out of vocabulary.
    """
    spark = docs.sparkSession
    keyed = docs.withColumns(_text_key_columns())
    keyed = keyed.select(
        "_text", sanitized_text().alias("text"), language_key().alias("language")
    )
    # A word and its separator take at least two bytes.
    max_words = (keyed.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2
    n_rare = model.weights.count() - len(model.common)
    n_passes = (
        min(model.order * max_words // PASS_LOOKUPS + 1, MAX_PASSES) if n_rare else 1
    )
    n_shards = max(n_rare // SHARD_WEIGHTS + 1, spark.sparkContext.defaultParallelism)
    model_state = (
        model.languages,
        model.unseen,
        model.stored,
        model.common,
        model.common_weights,
    )
    with contextlib.ExitStack() as stack, short_lived_shuffles(spark):
        broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model_state))
        stack.callback(broadcast.destroy)
        weights = _shard_weights(model.weights, n_shards).withColumn(
            "is_lookup", F.lit(False)
        )
        pass_results = []
        for pass_index in range(n_passes):
            pass_texts = keyed.filter(F.pmod("_text", n_passes) == pass_index)
            scored = _score_common_ngrams(pass_texts, model.order, broadcast, n_shards)
            sharded = scored.withColumn("is_lookup", F.lit(True))
            sharded = sharded.unionByName(weights, allowMissingColumns=True)
            pass_results.append(
                stack.enter_context(
                    staged(_lookup_sharded_weights(sharded, n_shards), "scores")
                )
            )
        # Each duplicate of a text contributed the same weight, so divide by the number of copies.
        mean_weight = F.expr("weight div n_copies") * WEIGHT_UNIT / F.col("n_tokens")
        log_perplexity = (-F.col("unseen") - mean_weight).alias("log_perplexity")
        scores = functools.reduce(DataFrame.union, pass_results).select(
            "_text", log_perplexity
        )
        return materialize(scores, "perplexities")


def with_log_perplexity(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Join ``log_perplexity`` from the output of ``score_texts``, replacing any existing column."""
    join_keys = _text_key_columns()
    keyed = docs.select(*columns_except(docs, ["log_perplexity"])).withColumns(
        join_keys
    )
    return lookup_join(keyed, scores, list(join_keys), "left").drop(*join_keys)


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    n = np.array(counts_of_counts, float)
    if n.all():
        discounts = (
            np.arange(1, 4)
            - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        )
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array(DEFAULT_DISCOUNTS)


def _estimate_weights(
    counts: DataFrame,
    order: int,
    min_count: int,
    stage: Callable[[DataFrame], DataFrame],
) -> tuple[pa.Table, DataFrame]:
    """Return the ``uniform`` probability per language, and ``gain`` and ``backoff`` per ``key``."""
    length, n, raw_count, discounted_count, total = map(
        F.col, ("length", "n", "seen", "kept", "total")
    )
    unigram_histogram = (
        counts.filter((length == 1) & n.between(1, 4)).groupBy("length", "n").count()
    )
    ngram_histogram = counts.filter(length < 0).groupBy(-length, "key").sum("n")
    counts_of_counts = {
        (size, count): freq
        for size, count, freq in unigram_histogram.union(ngram_histogram).collect()
    }

    def apply_discounts(size: int) -> DataFrame:
        discounts = estimate_discounts(
            [counts_of_counts.get((size, count), 0) for count in range(1, 5)]
        ).tolist()
        discount = (
            F.when(n == 1, discounts[1])
            .when(n == 2, discounts[2])
            .otherwise(discounts[3])
        )
        return (
            counts.filter((length == size) & (n > 0))
            .drop("total")
            .withColumn("kept", n - discount)
        )

    def interpolate(
        ngrams: DataFrame, backoff_prob: Column, fallback_prob: Column
    ) -> DataFrame:
        p = discounted_count / total + backoff_prob
        return ngrams.select(
            "key",
            "seen",
            p.alias("p"),
            _quantize_log_weight(p / fallback_prob).alias("gain"),
        )

    # Interpolate unigrams with a uniform distribution over the language's words plus one unknown.
    uniform_prob = (1 - F.sum(discounted_count) / F.sum(n)) / (F.count("*") + 1)
    words = apply_discounts(1)
    uniform = F.col("uniform")
    languages = stage(
        words.groupBy("context").agg(
            F.sum(n).alias("total"), uniform_prob.alias("uniform")
        )
    )
    words = words.join(F.broadcast(languages), "context")
    words = interpolate(words, uniform, uniform / UNKNOWN_WORDS)
    level = stage(words.filter(raw_count >= min_count))
    rare_words = words.filter(raw_count < min_count)
    weights = level
    for size in range(2, order + 1):
        ngrams, context_total = apply_discounts(size), (
            raw_count if size == order else total
        )
        # An n-gram below min_count can't be the context of any n-gram in the model.
        may_be_context = raw_count.isNull() | (raw_count >= min_count)
        totals = counts.filter(
            (length == size - 1) & (context_total > 0) & may_be_context
        )
        totals = totals.select(
            F.col("key").alias("context"), context_total.alias("total")
        )
        contexts = stage(
            totals.unionByName(
                ngrams.select("context", "kept", "seen"), allowMissingColumns=True
            )
            .groupBy("context")
            .agg(*(F.sum(name).alias(name) for name in ("total", "kept", "seen")))
            .filter(discounted_count.isNotNull())
            .select(
                "context", "total", "seen", (1 - discounted_count / total).alias("rest")
            )
        )
        lower_order = level.select(F.col("key").alias("suffix"), "p")
        ngrams = lookup_join(ngrams, contexts.drop("seen"), ["context"])
        backoff_prob = F.col("rest") * F.col("p")
        level = stage(
            interpolate(
                lookup_join(ngrams, lower_order, ["suffix"]), backoff_prob, backoff_prob
            )
        )
        backoff = _quantize_log_weight(F.col("rest")).alias("backoff")
        for new_weights in level, contexts.select(
            F.col("context").alias("key"), "seen", backoff
        ):
            weights = weights.unionByName(new_weights, allowMissingColumns=True)
    weight_sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("gain", "backoff")
    )
    weights = weights.groupBy("key").agg(F.max(raw_count).alias("seen"), *weight_sums)
    rare_words = rare_words.select(
        "key", "seen", "gain", F.lit(0).cast("long").alias("backoff")
    )
    return languages.toArrow().sort_by("context"), weights.unionByName(rare_words)


def _score_common_ngrams(
    texts: DataFrame, order: int, broadcast: Broadcast, n_shards: int
) -> DataFrame:
    """Emit a row per text with its summed common weights, plus rare-key lookups packed by shard."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, oov_log_probs, key_filter, common, common_weights = (
            cloudpickle.loads(broadcast.value)
        )
        for batch in split_batches(batches):
            text_keys = to_hashes(batch["_text"])
            language = to_hashes(batch["language"])
            ngrams, offsets = build_word_ngrams(batch["text"], language, order)
            keys = np.column_stack(suffix_keys(ngrams)[1:]).ravel()
            candidates = np.flatnonzero(key_filter.passes(keys))
            common_indices = common.find(keys[candidates])
            yield _build_record_batch(
                _SCORES | _DEALT,
                _text=batch["_text"],
                weight=sums(
                    common_weights.take(common_indices),
                    np.searchsorted(candidates, order * offsets),
                ),
                n_tokens=np.diff(offsets) - 1,
                unseen=oov_log_probs[languages.find(language)],
                shard=text_keys % n_shards,
            )
            rare_indices = candidates[common_indices < 0]
            rare_text_keys = np.repeat(
                text_keys, np.diff(np.searchsorted(rare_indices, order * offsets))
            )
            yield _build_record_batch(
                _SCORES | _DEALT,
                **_pack_by_shard(keys[rare_indices], rare_text_keys, n_shards),
            )

    return texts.mapInArrow(score_partition, f"{_SCORE_COLUMNS}, {_DEALT_COLUMNS}")


def _shard_weights(weights: DataFrame, n_shards: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _pack_by_shard(*map(to_hashes, batch.columns), n_shards)
            )

    return weights.select("key", _weight()).mapInArrow(pack_partition, _DEALT_COLUMNS)


def _lookup_sharded_weights(sharded: DataFrame, n_shards: int) -> DataFrame:
    """Look up the rare n-gram weights and sum all weights per text.

    Each task loads its shard of the weight table and streams the lookups against it. Results are
    shuffled back to each text's shard in packed form, which avoids a row per text and key or shard.
    """

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_chunks = [np.zeros((2, 0), np.uint64)]
        index = None
        weights = None
        for batch in batches:
            is_lookup = batch["is_lookup"].to_numpy(zero_copy_only=False)
            weight_chunks.append(unpack(batch["packed"].filter(~is_lookup), 2))
            if not is_lookup.any():
                continue
            if index is None:
                keys, weights = np.hstack(weight_chunks)
                index = SortedHashIndex(keys)
                weights = np.append(weights.view(np.int64), 0)
            yield batch.filter(batch["packed"].is_null()).select(list(_SCORES | _DEALT))
            for keys, text_keys in _pairs(batch["packed"].filter(is_lookup)):
                starts = np.flatnonzero(run_start_mask(text_keys))
                partial_sums = np.add.reduceat(
                    weights.take(index.find(keys)), starts
                ).view(np.uint64)
                yield _build_record_batch(
                    _SCORES | _DEALT,
                    **_pack_by_shard(text_keys[starts], partial_sums, n_shards),
                )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(list(_SCORES)).drop_null()
            for text_keys, partial_sums in _pairs(batch["packed"]):
                indices, totals = sum_by_key(text_keys, partial_sums.view(np.int64))
                yield _build_record_batch(
                    _SCORES, _text=text_keys[indices].view(np.int64), weight=totals
                )

    shard = F.col("shard").cast("int")
    partial_scores = (
        sharded.repartitionById(n_shards, shard)
        .sortWithinPartitions("is_lookup")
        .mapInArrow(look_up_weights, f"{_SCORE_COLUMNS}, {_DEALT_COLUMNS}")
        .repartitionById(n_shards, shard)
        .mapInArrow(sum_weights, _SCORE_COLUMNS)
    )
    return partial_scores.groupBy("_text").agg(
        F.sum(F.col("weight").cast("decimal(19, 0)")).alias("weight"),
        F.count("n_tokens").alias("n_copies"),
        *(F.max(name).alias(name) for name in ("n_tokens", "unseen")),
    )


def _pairs(packed: pa.Array) -> Iterator[np.ndarray]:
    packed = packed.drop_null()
    return (unpack(packed[chunk], 2) for chunk in iter_slices(packed, _UNPACKED_BYTES))


def _pack_by_shard(
    keys: np.ndarray, values: np.ndarray, n_shards: int
) -> dict[str, pa.Array]:
    shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    sort_order = np.argsort(shards, kind="stable")
    return pack(shards[sort_order], np.vstack([keys[sort_order], values[sort_order]]))


def _build_record_batch(
    types: dict[str, pa.DataType], **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch, filling any missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    null_columns = {name: pa.nulls(n_rows, dtype) for name, dtype in types.items()}
    return pa.record_batch(null_columns | columns, pa.schema(types))


def _text_key_columns() -> dict[str, Column]:
    return {"_text": F.xxhash64(sanitized_text(), language_key())}


def _quantize_log_weight(ratio: Column) -> Column:
    return F.rint(F.log(ratio) / WEIGHT_UNIT).cast("long")


def _weight() -> Column:
    return (F.col("gain") + F.col("backoff")).alias("weight")

"""Compute exact counts and continuation counts of word n-grams, using 64-bit word hashes.

N-grams are sharded by their second-to-last word and shuffled as packed arrays. Each shard therefore
has the full left and right context of its words and can count them and their n-grams locally.
To limit skew, n-grams of a hot (very frequent) word are also sharded by their last word, and the
resulting partial counts are merged afterwards.
"""

import contextlib
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import chain, run_start_mask, mix64, ranges
from cardledger.llm.batches import split_batches, to_hashes
from cardledger.llm.counting import count_keys
from cardledger.llm.texts import Texts, build_padded_ngrams
from cardledger.workspace import short_lived_shuffles, staged

START, END = mix64(np.array([-1, -2]))

# Bytes of input text per shard, and per map-side aggregation batch before the shuffle.
SHARD_BYTES = 1 << 21
TALLY_BYTES = 1 << 22
# N-grams are several times larger than their text, so shuffle in passes to limit disk usage.
PASS_BYTES = 1 << 25
MAX_PASSES = 4
# Fraction of texts sampled to detect hot words. Affects only shard balance, not the counts.
BALANCING_SHARE = 0.01

_COLUMNS = "length", "key", "context", "suffix", "n", "seen", "total"


def build_word_ngrams(
    texts: pa.Array, languages: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram matrix and the column offsets of each text.

    There is one column per token, including each text's start and end markers. A column holds the
    language, followed by the token hashes of the n-gram ending at that position.
    """
    words = Texts.of(texts).words()
    tokens = np.insert(words.hashes(), words.offsets[:-1], START)
    ngrams, offsets = build_padded_ngrams(
        tokens, words.offsets + np.arange(len(texts) + 1), order, START
    )
    ngrams[-1, offsets[1:] - 1] = END
    return np.vstack([np.repeat(languages, np.diff(offsets)), ngrams]), offsets


def suffix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return keys for each column's last 0, 1, 2, ... tokens. The 0-token key is the language."""
    keys = [ngrams[0]]
    for tokens in ngrams[:0:-1]:
        keys.append(chain(keys[-1], tokens))
    return keys


def pack(shards: np.ndarray, matrix: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each run of equal shard ids as a ``shard`` and a row-major ``packed`` matrix."""
    starts = np.flatnonzero(run_start_mask(shards))
    buffers = [chunk.tobytes() for chunk in np.split(matrix, starts, axis=1)[1:]]
    return {
        "shard": pa.array(shards[starts], pa.int64()),
        "packed": pa.array(buffers, pa.binary()),
    }


def unpack(packed: pa.Array, n_rows: int) -> np.ndarray:
    """Deserialize the matrices written by ``pack`` and concatenate them horizontally."""
    buffers = Texts.of(packed)
    values = buffers.data.view(np.uint64)
    offsets = buffers.offsets // 8
    widths = np.diff(offsets) // n_rows
    indices = ranges(offsets[:-1], widths)
    strides = np.repeat(widths, widths)
    return np.vstack([values[indices + row * strides] for row in range(n_rows)])


@contextlib.contextmanager
def counted_ngrams(
    corpus: DataFrame, order: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield counts of the n-grams in ``text`` by ``language``, valid within the ``with`` block.

    There is a row for every token, and for every longer n-gram whose raw count (``seen``) is at
    least ``min_count``. Each row holds the ``length``, the ``key``, and the ``context`` and
    ``suffix`` keys. ``n`` is the raw count at the highest order, and the continuation count (the
    number of distinct preceding tokens) at lower orders.

    Two aggregates also include n-grams below ``min_count``. At lower orders, summing ``total`` over
    a key's rows gives the sum of ``n`` over all n-grams with that context. Rows with a negated
    ``length`` hold counts of counts: ``n`` is the number of n-grams whose count is ``key`` (1 to 4).
    """
    n_bytes = corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_passes = min(n_bytes // PASS_BYTES + 1, MAX_PASSES)
    n_shards = n_passes * (n_bytes // SHARD_BYTES // n_passes + 1)
    with contextlib.ExitStack() as stack:
        pass_counts = []
        with short_lived_shuffles(corpus.sparkSession):
            hot_slots = _find_hot_token_slots(corpus, order)
            for pass_index in range(n_passes):
                sharded = _shard_ngrams(
                    corpus, order, hot_slots, range(pass_index, n_shards, n_passes)
                )
                counts = _count_shards(sharded, order, hot_slots, min_count)
                pass_counts.append(stack.enter_context(staged(counts, "grams")))
            all_counts = functools.reduce(DataFrame.union, pass_counts)
            merged = stack.enter_context(
                staged(_merge_partial_counts(all_counts.filter("partial")), "sums")
            )
        yield all_counts.filter("NOT partial").drop("partial").unionByName(merged)


def _find_hot_token_slots(corpus: DataFrame, order: int) -> np.ndarray:
    """Return a mask, indexed by a token's low bits, of the tokens to count across many shards."""
    if order < 3:
        # Bigrams lack the left context of their first word, so treat every token as hot.
        return np.ones(1, bool)
    sample = corpus.select("text").sample(BALANCING_SHARE, seed=0)
    word_counts = count_keys(
        sample, lambda batch: Texts.of(batch["text"]).words().hashes()
    )
    hot_words = word_counts.filter(
        F.col("n") > BALANCING_SHARE * SHARD_BYTES / 32
    ).toArrow()
    hot_tokens = np.append(to_hashes(hot_words["key"]), [START, END])
    hot_slots = np.zeros(1 << (64 * len(hot_tokens)).bit_length(), bool)
    hot_slots[hot_tokens & len(hot_slots) - 1] = True
    return hot_slots


def _is_hot_token(tokens: np.ndarray, hot_slots: np.ndarray) -> np.ndarray:
    return hot_slots.take((tokens & len(hot_slots) - 1).view(np.int64))


def _shard_ngrams(
    corpus: DataFrame, order: int, hot_slots: np.ndarray, shards: range
) -> DataFrame:
    """Return the pre-aggregated n-gram counts for one pass's ``shards``, packed by shard."""

    def assign_shards(ngrams: np.ndarray) -> np.ndarray:
        shard_key = chain(ngrams[-2], ngrams[-1] * _is_hot_token(ngrams[-2], hot_slots))
        return ((shard_key >> 32) * shards.stop >> 32).astype(np.uint32)

    def extract_pass_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        ngrams, _ = build_word_ngrams(
            batch["text"], to_hashes(batch["language"]), order
        )
        return ngrams.compress(
            assign_shards(ngrams) % shards.step == shards.start, axis=1
        )

    def aggregate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TALLY_BYTES):
            ngrams = np.hstack(
                [extract_pass_ngrams(chunk) for chunk in split_batches([batch])]
            )
            shard_ids = assign_shards(ngrams).astype(np.uint64)
            keys = suffix_keys(ngrams)[-1]
            # Cluster equal languages and words together to improve shuffle compression.
            cluster_key = (
                ngrams[0] >> 58 << 58 | ngrams[-2] << 52 >> 6 | ngrams[-1] << 54 >> 18
            )
            shard_bits = shards.stop.bit_length()
            sort_order = np.argsort(
                shard_ids << 64 - shard_bits | (cluster_key | keys >> 28) >> shard_bits
            )
            starts = np.flatnonzero(run_start_mask(keys[sort_order]))
            indices = sort_order[starts]
            n = np.diff(starts, append=len(keys)).view(np.uint64)
            yield pa.record_batch(
                pack(shard_ids[indices], np.vstack([ngrams.take(indices, axis=1), n]))
            )

    return corpus.mapInArrow(aggregate_and_pack, "shard long, packed binary")


def _count_shards(
    sharded: DataFrame, order: int, hot_slots: np.ndarray, min_count: int
) -> DataFrame:
    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((order + 2, 0), np.uint64)
        for batch in batches:
            counts = _merge_ngram_counts(
                np.hstack([counts, unpack(batch["packed"], order + 2)])
            )
        yield from _summarize_shard(
            counts[:-1], counts[-1].astype(np.int64), hot_slots, min_count
        )

    schema = ", ".join(f"{name} long" for name in _COLUMNS)
    return sharded.groupBy("shard").applyInArrow(
        count_shard, f"{schema}, partial boolean"
    )


def _merge_partial_counts(partial: DataFrame) -> DataFrame:
    key_aggs = (F.max(name).alias(name) for name in ("context", "suffix"))
    count_aggs = (F.sum(name).alias(name) for name in ("n", "seen", "total"))
    return partial.groupBy("length", "key").agg(*key_aggs, *count_aggs)


def _summarize_shard(
    ngrams: np.ndarray, seen: np.ndarray, hot_slots: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's rows of the count table, derived from its distinct highest-order n-grams.

    Rows that must be merged with those of other shards are marked ``partial``.
    """
    order = len(ngrams) - 1
    if order >= 3:
        # Every word has a successor, so these include all bigrams ending in a shard-local word.
        is_local = ~_is_hot_token(ngrams[-2], hot_slots)
        bigrams = ngrams[[0, -3, -2]].compress(is_local, axis=1)
        indices, n = sum_by_key(suffix_keys(bigrams)[-1], seen[is_local])
        local_unigrams = _build_ngram_columns(
            *_aggregate_suffixes(bigrams.take(indices, axis=1), n, n)
        )
    # The start marker is only used as context and is never predicted.
    n = np.where(ngrams[-1] == START, 0, seen)
    for length in range(order, 0, -1):
        keep_mask = (
            seen >= min_count if length > 1 else _is_hot_token(ngrams[-1], hot_slots)
        )
        columns = _build_ngram_columns(
            ngrams.compress(keep_mask, axis=1), n[keep_mask], seen[keep_mask]
        )
        yield _build_count_batch(length, partial=length == 1, **columns)
        if length == 1:
            return
        yield _build_count_batch(
            -length, key=np.arange(1, 5), n=np.bincount(n[n < 5], minlength=5)[1:]
        )
        if length < order:
            context = suffix_keys(ngrams[:-1])[-1]
            indices, total = sum_by_key(context, n)
            if length == 2:
                # The local unigrams and their totals line up because both are sorted by key.
                is_local = ~_is_hot_token(ngrams[-2, indices], hot_slots)
                yield _build_count_batch(
                    1, partial=False, **local_unigrams, total=total[is_local]
                )
                indices = indices[~is_local]
                total = total[~is_local]
            yield _build_count_batch(length - 1, key=context[indices], total=total)
        ngrams, n, seen = _aggregate_suffixes(ngrams, n, seen)


def _aggregate_suffixes(
    ngrams: np.ndarray, n: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the suffixes of distinct n-grams, with their continuation counts and raw counts."""
    suffixes = np.delete(ngrams, 1, axis=0)
    indices, n, seen = sum_by_key(suffix_keys(suffixes)[-1], np.sign(n), seen)
    return suffixes.take(indices, axis=1), n, seen


def _build_ngram_columns(
    ngrams: np.ndarray, n: np.ndarray, seen: np.ndarray
) -> dict[str, np.ndarray]:
    *_, suffix, key = suffix_keys(ngrams)
    context = suffix_keys(ngrams[:-1])[-1]
    return {"key": key, "context": context, "suffix": suffix, "n": n, "seen": seen}


def _build_count_batch(
    length: int, partial: bool = True, **columns: np.ndarray
) -> pa.RecordBatch:
    n_rows = len(columns["key"])
    value_columns = {name: values.view(np.int64) for name, values in columns.items()}
    null_columns = dict.fromkeys(_COLUMNS, pa.nulls(n_rows, pa.int64()))
    constant_columns = {
        "length": np.full(n_rows, length),
        "partial": np.full(n_rows, partial),
    }
    return pa.record_batch(null_columns | value_columns | constant_columns)


def _merge_ngram_counts(ngram_counts: np.ndarray) -> np.ndarray:
    """Merge duplicate n-gram columns, summing the counts stored in the matrix's last row."""
    indices, n = sum_by_key(suffix_keys(ngram_counts[:-1])[-1], ngram_counts[-1])
    return np.vstack([ngram_counts[:-1].take(indices, axis=1), n])


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one index per distinct key, followed by the per-key sums of each value array."""
    sort_order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    return sort_order[starts], *(
        np.add.reduceat(array[sort_order], starts) for array in values
    )

"""Document scoring with a log-bilinear language model trained on the full corpus.

Tokens are ASCII-lowercased words plus one end-of-text token per text, all counted in Spark. The
network predicts the most frequent tokens and one out-of-vocabulary (OOV) symbol, whose probability
is split among the other tokens by add-one count, so every word has a probability and they sum to 1.

Training runs in passes over disjoint splits of the corpus. Each task updates the parameters on its
own partition, and Spark averages the results, weighted by token count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import SortedHashIndex, counts, lengths_to_offsets, sums
from cardledger.llm.batches import (
    with_arrow_columns,
    split_batches,
    to_hashes,
    to_list_array,
    sanitized_text,
)
from cardledger.llm.counting import count_keys
from cardledger.llm.log_bilinear import LogBilinear
from cardledger.llm.texts import Texts, build_padded_ngrams
from cardledger.operators.skew import lookup_join
from cardledger.workspace import materialize

TOKENS_PER_BATCH = 1 << 18

_END_TOKEN_HASH = np.zeros(1, np.uint64)


@dataclass(frozen=True)
class CommonTokens:
    """Hashes, counts and network symbol IDs of the most frequent tokens.

    The last element of ``counts`` and ``symbols`` is the default for any other token.
    """

    hashes: SortedHashIndex
    counts: np.ndarray
    symbols: np.ndarray

    def ngrams(
        self, indices: np.ndarray, offsets: np.ndarray, order: int
    ) -> np.ndarray:
        """Return symbol IDs for the n-gram ending at each token, given indices into ``hashes``."""
        word_ids = self.symbols.take(np.delete(indices, offsets[1:] - 1))
        end_id = self.symbols[self.hashes.find(_END_TOKEN_HASH)[0]]
        return build_padded_ngrams(
            word_ids, offsets - np.arange(len(offsets)), order, end_id
        )[0]


@dataclass(frozen=True)
class CorpusModel:
    """A table of all token counts, the most frequent tokens in memory, and the trained network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonTokens
    network: LogBilinear

    @property
    def smoothed_total(self) -> int:
        """The sum of all add-one smoothed counts, plus one for unseen tokens."""
        return self.n_tokens + self.n_distinct + 1


def fit_corpus_model(
    docs: DataFrame,
    vocabulary: int = 4096,
    context: int = 2,
    width: int = 16,
    passes: int = 2,
    common_tokens: int = 1 << 18,
) -> CorpusModel:
    """Count tokens and train on every ``text``, including duplicates. Nulls are treated as empty.

    The network has ``width``-dimensional embeddings for ``vocabulary`` tokens and conditions on the
    previous ``context`` tokens. Counts for the top ``common_tokens`` tokens are sent to the tasks
    and the rest stay in a table; this cutoff does not affect the scores.
    """
    corpus = docs.select(sanitized_text().alias("text"))
    token_counts = materialize(
        count_keys(corpus, lambda batch: _hash_tokens(batch["text"])[0]), "tokens"
    )
    # Safe to collect: k distinct counts require at least k (k + 1) / 2 tokens.
    histogram = sorted(token_counts.groupBy("n").count().collect(), reverse=True)
    raw_counts, bin_sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    n_tokens = int(raw_counts @ bin_sizes)
    n_distinct = int(bin_sizes.sum())
    limit = max(common_tokens, vocabulary)
    min_count = int(
        raw_counts[lengths_to_offsets(bin_sizes)[:-1] < limit].min(initial=n_tokens)
    )
    top_tokens = (
        token_counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "key")
        .limit(limit)
        .toArrow()
    )
    common, symbol_counts = _assign_symbol_ids(
        top_tokens, vocabulary, n_tokens + n_distinct + 1
    )
    network = LogBilinear.untrained(symbol_counts, context, width)
    for pass_index in range(passes):
        pass_texts = corpus.filter(F.pmod(F.xxhash64("text"), passes) == pass_index)
        network = _train_epoch(pass_texts, common, network, pass_index)
    return CorpusModel(token_counts, n_tokens, n_distinct, common, network)


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and base-10 log-probabilities.

    ``score`` comes from the full model and ``base_score`` from the add-one unigram baseline.
    ``n_known`` is how many of the ``n_tokens`` were seen in training. A null or empty text has only
    the end-of-text token. IDs may be null or duplicated, and other columns are ignored.
    """
    common = model.common
    network = model.network
    total = model.smoothed_total
    log_oov_count = np.log10(total * network.priors[common.symbols[-1]])

    def score_slice(texts: pa.Array) -> dict:
        tokens, offsets = _hash_tokens(texts)
        indices = common.hashes.find(tokens)
        ngrams = common.ngrams(indices, offsets, network.context + 1)
        chunks = np.array_split(ngrams, len(tokens) // TOKENS_PER_BATCH + 1, axis=1)
        network_log_probs = np.concatenate(
            [network.log_probabilities(chunk) for chunk in chunks]
        )
        log_counts = np.log10(common.counts.take(indices) + 1)
        is_rare = indices < 0
        log_oov_share = np.where(
            ngrams[-1] == common.symbols[-1], log_counts - log_oov_count, 0
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": counts(~is_rare, offsets),
            "base_score": sums(log_counts - np.log10(total), offsets),
            "score": sums(network_log_probs / np.log(10) + log_oov_share, offsets),
            "rare": to_list_array(
                tokens[is_rare].view(np.int64),
                lengths_to_offsets(counts(is_rare, offsets)),
            ),
        }

    schema = (
        "n_tokens long, n_known long, base_score double, score double, rare array<long>"
    )
    scored = with_arrow_columns(
        docs.select("doc_id", "text"), score_slice, schema
    ).drop("text")
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    # Rare tokens were scored as unseen. Their actual counts raise both scores by the same amount.
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("key")), model.counts, ["key"]
    )
    corrections = F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias(
        "gain"
    )
    joined = scored.join(rare_counts.groupBy("row").agg(*corrections), "row", "left")
    return joined.fillna(0, ["n_found", "gain"]).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("n_found")).alias("n_known"),
        *(
            (F.col(name) + F.col("gain")).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, including end-of-text tokens, and the per-text offsets."""
    words = Texts.of(pc.ascii_lower(texts)).words()
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH), offsets


def _assign_symbol_ids(
    top_tokens: pa.Table, vocabulary: int, total: int
) -> tuple[CommonTokens, np.ndarray]:
    """Assign vocabulary and OOV symbol IDs by descending add-one count; also return the counts."""
    raw_counts = top_tokens["n"].to_numpy()
    vocab_counts = raw_counts[:vocabulary] + 1
    oov_count = total - vocab_counts.sum()
    oov_id = np.count_nonzero(vocab_counts > oov_count)
    symbols = np.full(len(raw_counts) + 1, oov_id)
    symbols[: len(vocab_counts)] = np.delete(np.arange(len(vocab_counts) + 1), oov_id)
    common = CommonTokens(
        SortedHashIndex(to_hashes(top_tokens["key"])), np.append(raw_counts, 0), symbols
    )
    return common, np.insert(vocab_counts, oov_id, oov_count)


def _train_epoch(
    corpus: DataFrame, common: CommonTokens, network: LogBilinear, pass_index: int
) -> LogBilinear:
    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = _hash_tokens(batch["text"])
        return common.ngrams(common.hashes.find(tokens), offsets, network.context + 1)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = pass_index << 32 | TaskContext.get().partitionId()
        trained, n_examples = network.trained(
            map(extract_ngrams, split_batches(batches)), seed
        )
        if n_examples:
            weighted = np.append(trained.parameters, 1).astype(np.float64) * n_examples
            yield pa.record_batch({"cell": np.arange(len(weighted)), "value": weighted})

    summed = (
        corpus.mapInArrow(train_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = summed.toArrow().sort_by("cell").column(1).to_numpy()
    if not len(totals):
        return network
    return replace(network, parameters=(totals[:-1] / totals[-1]).astype(np.float32))

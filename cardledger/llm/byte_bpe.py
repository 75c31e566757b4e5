"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Each task pre-tokenizes its texts and encodes each distinct piece once. Pieces of similar length are
padded into a matrix, where each step merges the leftmost lowest-ranked pair of every row.
There is no shuffle, and only the vocabulary is sent to the tasks.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import SortedHashIndex, mix64, lengths_to_offsets
from cardledger.llm.batches import with_arrow_columns, to_list_array
from cardledger.llm.texts import Texts

# The GPT-2 pre-tokenization pattern, which splits a text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix width per length bucket. Merging a row is quadratic in width, so longer pieces use a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
# Use larger slices than the default, since pieces are deduplicated within each slice.
SLICE_BYTES = 1 << 21

_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_IDS_SCHEMA = "token_ids array<int>"


class Vocabulary:
    """A byte-level BPE vocabulary. A token's merge rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = SortedHashIndex(_hash_pairs(left, right))
        self._merged = np.append(merged, np.int32(_NO_MERGE))

    @staticmethod
    def read(path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, or ``_NO_MERGE``, which exceeds every valid rank."""
        merge_indices = self._pairs.find(_hash_pairs(left, right).ravel())
        return self._merged[merge_indices].reshape(left.shape)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` into ``token_ids``, replacing any existing column of that name.

    There are no special tokens. Null or empty texts produce no ids. Every row is encoded
    independently, including duplicates.
    """

    def encode_slice(texts: pa.Array) -> dict:
        return {"token_ids": _encode(texts, vocabulary)}

    return with_arrow_columns(docs, encode_slice, _TOKEN_IDS_SCHEMA, size=SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    A null array decodes to empty bytes. A null or out-of-vocabulary id raises an error.
    """
    input_cols = [F.col("token_ids")]
    return with_arrow_columns(
        df,
        lambda ids: {"decoded": _decode(ids, vocabulary)},
        "decoded binary",
        input_cols,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker, which halves per-task memory.

    If ``packed``, ``token_ids`` is binary, with each id as a little-endian 32-bit integer.
    """

    def round_trip_slice(texts: pa.Array) -> dict:
        ids = _encode(texts, vocabulary)
        return {
            "token_ids": _pack_ids(ids) if packed else ids,
            "decoded": _decode(ids, vocabulary),
        }

    ids_schema = "token_ids binary" if packed else _TOKEN_IDS_SCHEMA
    return with_arrow_columns(
        docs, round_trip_slice, f"{ids_schema}, decoded binary", size=SLICE_BYTES
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pretokenize = regex.compile(vocabulary.pattern).findall
    pieces = [pa.array(pretokenize(text), pa.string()) for text in texts.to_pylist()]
    dict_array = pa.concat_arrays(pieces).dictionary_encode()
    encoded = _encode_pieces(dict_array.dictionary, vocabulary).take(dict_array.indices)
    return to_list_array(
        encoded.values, encoded.offsets.take(lengths_to_offsets(list(map(len, pieces))))
    )


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens = vocabulary.tokens.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("A token id is null or not in the vocabulary.")
    token_lists = to_list_array(
        tokens, lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    )
    return pc.binary_join(token_lists, pa.scalar(b"", tokens.type))


def _pack_ids(ids: pa.Array) -> list[bytes]:
    return [row.astype("<u4").tobytes() for row in ids.to_numpy(zero_copy_only=False)]


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
    texts = Texts.of(pieces)
    starts = texts.offsets[:-1]
    lengths = np.diff(texts.offsets)
    byte_ids = vocabulary.byte_ids[texts.data]
    # A piece has at most as many ids as bytes, so its ids can be written at its byte offset.
    ids = np.full(len(byte_ids), _NO_MERGE, np.int32)
    vocab_ids = (
        pc.index_in(pieces.cast(pa.large_binary()), vocabulary.tokens)
        .fill_null(-1)
        .to_numpy()
    )
    ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
    buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
    for bucket, width in enumerate(BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        columns = np.arange(width + 1)
        matrix = byte_ids.take(starts[rows, None] + columns, mode="clip")
        matrix[columns >= lengths[rows, None]] = _NO_MERGE
        for finished_rows, merged_ids in _merge_matrix(matrix, vocabulary):
            row, column = np.nonzero(merged_ids != _NO_MERGE)
            ids[starts[rows[finished_rows[row]]] + column] = merged_ids[row, column]
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        piece_slice = slice(starts[row], starts[row] + lengths[row])
        ids[piece_slice] = _merge_long_piece(byte_ids[piece_slice], vocabulary)
    token_positions = np.flatnonzero(ids != _NO_MERGE)
    return to_list_array(
        ids[token_positions], np.searchsorted(token_positions, texts.offsets)
    )


def _merge_matrix(
    ids: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge all rows in lockstep, yielding the indices and token ids of rows as they finish.

    The last column is always padding. ``ranks`` holds the merge rank of each token with the next.
    """
    row_indices = np.arange(len(ids))
    ranks = vocabulary.merged(ids, np.roll(ids, -1, axis=1))
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(ids)), merge_pos]
        active = min_rank != _NO_MERGE
        yield row_indices[~active], ids[~active]
        width = ids.shape[1] - 1
        keep_mask = active[:, None] & (np.arange(width + 1) != merge_pos[:, None] + 1)
        row_indices, merge_pos, min_rank = (
            row_indices[active],
            merge_pos[active],
            min_rank[active],
        )
        ids, ranks = (
            matrix[keep_mask].reshape(len(merge_pos), width) for matrix in (ids, ranks)
        )
        rows = np.arange(len(merge_pos))
        ids[rows, merge_pos] = min_rank
        ranks[rows, merge_pos] = vocabulary.merged(min_rank, ids[rows, merge_pos + 1])
        ranks[rows, merge_pos - 1] = vocabulary.merged(
            ids[rows, merge_pos - 1], min_rank
        )


def _merge_long_piece(byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Merge one piece with a heap, in ``_merge_matrix`` order, padding the vacated positions."""
    ids = [*byte_ids.tolist(), _NO_MERGE]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids) - 1))
    rank_cache, heap = {}, []

    def get_merge_rank(pos: int) -> int:
        pair = ids[pos], ids[next_pos[pos]]
        if pair not in rank_cache:
            rank_cache[pair] = vocabulary.merged(*np.array(pair)[:, None]).item()
        return rank_cache[pair]

    def push_candidate(pos: int) -> None:
        if pos >= 0 and (rank := get_merge_rank(pos)) != _NO_MERGE:
            heapq.heappush(heap, rank << 32 | pos)

    for pos in range(len(byte_ids)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if get_merge_rank(pos) == rank:
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, _NO_MERGE
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            push_candidate(pos)
            push_candidate(prev_pos[pos])
    return ids[:-1]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.int64) << 32 | right)

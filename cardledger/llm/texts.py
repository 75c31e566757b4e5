"""Vectorized tokenization: a batch of texts is one UTF-8 byte array, and tokens are spans of it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardledger.llm.arrays import chain, mix64, lengths_to_offsets, ranges
from cardledger.llm.batches import to_list_array

_LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as concatenated bytes and the offsets that delimit each text."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Texts(data, offsets - offsets[0])

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes from ``low`` to ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of ``characters``."""
        return np.logical_or.reduce(
            [self.data == ord(character) for character in characters]
        )

    def words(self) -> "Tokens":
        """Split into words on ASCII whitespace (the space and U+0009 to U+000D)."""
        return self.split(self.among(" ") | self.between("\t", "\r"))

    def split(self, separator_mask: np.ndarray) -> "Tokens":
        """Split each text into runs of non-separator bytes."""
        after_separator = np.concatenate([[True], separator_mask])
        before_separator = np.concatenate([separator_mask, [True]])
        is_text_boundary = np.zeros(len(after_separator), bool)
        is_text_boundary[self.offsets] = True
        starts = np.flatnonzero(
            (after_separator | is_text_boundary) & ~before_separator
        )
        ends = np.flatnonzero((before_separator | is_text_boundary) & ~after_separator)
        return Tokens(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Tokens:
    """Ordered token spans of ``data``, and the offsets that delimit each text's tokens."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        long_tokens = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, n_tail_blocks)
        byte_offsets = 8 * ranges(1, n_tail_blocks)
        tail_blocks = blocks[self.starts[token_indices] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS.take(
            lengths[token_indices] - byte_offsets, mode="clip"
        )
        hashes[long_tokens] += np.add.reduceat(
            mix64(tail_blocks ^ mix64(byte_offsets)),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return chain(hashes, lengths.view(np.uint64))

    def joined(self, token_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the tokens at ``token_indices`` with spaces, one string per ``offsets`` segment."""
        span_offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(span_offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.string(), len(span_offsets) - 1, buffers
        )
        return pc.binary_join(
            to_list_array(tokens_and_gaps.take(2 * token_indices), offsets), " "
        )


def tokenize_normalized(column: pa.Array | pa.ChunkedArray) -> Tokens:
    """Lowercase the texts and split them on whitespace and punctuation, which are dropped."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    separator_mask = ~(
        texts.between("a", "z") | texts.between("0", "9") | (data >= 0x80)
    )
    # U+0080 to U+00BF and U+2000 to U+203F cover the common non-ASCII spaces, quotes and dashes.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    separator_mask[two_byte_starts[:, None] + np.arange(2)] = True
    separator_mask[three_byte_starts[:, None] + np.arange(3)] = True
    return texts.split(separator_mask)


def build_padded_ngrams(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    order: int,
    boundary_id: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each token and at each end-of-text marker, and their offsets.

    Row ``i`` holds the ``i``-th id of every n-gram. ``boundary_id``, which may vary per text, is
    used both as the end-of-text marker and as padding before the first token.
    """
    token_ids = np.insert(token_ids, offsets[1:], boundary_id)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.empty((order, len(token_ids)), token_ids.dtype)
    ngrams[-1] = token_ids
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, offsets[:-1]] = boundary_id
    return ngrams, offsets

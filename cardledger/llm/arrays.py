"""NumPy primitives for processing one batch of texts within a task.

A batch of sequences is stored as a flat array with ``offsets``: sequence ``i`` lies between
``offsets[i]`` and ``offsets[i + 1]``.
"""

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += _SPLITMIX_INCREMENT
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    combined = left * _SPLITMIX_MULTIPLIERS[0]
    combined ^= combined >> 29
    combined += right
    return combined


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to a hash, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence index of each position. Intended for a small number of positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence using a 64-bit accumulator."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the ``rolling_reduce`` windows that lie within a single sequence."""
    lengths = np.diff(offsets)
    n_valid = np.maximum(lengths - width + 1, 0)
    repeats = np.column_stack([n_valid, lengths - n_valid]).ravel()
    mask = np.repeat(np.tile([True, False], len(lengths)), repeats)
    return mask[: max(len(mask) - width + 1, 0)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each sequence and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(segment_ids_at(offsets, starts))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of length ``size``."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class SortedHashIndex:
    """A sorted array of distinct hashes, with a lookup table keyed on their leading bits."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._sorted = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._sorted, bucket_bounds).astype(np.int32)

    def __len__(self) -> int:
        return len(self._sorted) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original array, or -1 if it is absent."""
        positions = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._sorted.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._sorted[positions[pending]] < hashes[pending]]
        return np.where(
            self._sorted.take(positions) == hashes,
            self._places.take(positions),
            np.int64(-1),
        )

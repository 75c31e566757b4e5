"""Approximate edit-distance search over word sequences, using CGK embedding and bit-sampling LSH.

The embedding is from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016). At each step, a random walk emits the
current word and advances if a random bit determined by that word and step is set. Walks over
similar sequences resynchronize after an edit, so a small edit distance becomes a small Hamming
distance, and a few sampled positions of the two embeddings are likely to match.

One walk starts at every word of a text. An item is only looked up by positions that its own walk
reaches before the item ends, so a single walk per word covers windows of every item length.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from cardledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_ids_at,
    ranges,
)

# Walk steps eligible for sampling. An item uses the longest span that its walk completes.
STEPS = (0, 1, 2, 4, 6, 8, 12, 16, 20, 24, 28, 32, 40, 48, 56, 64)
SPANS = (0, 2, 4, 8, 16, 32, 64)
SAMPLED_POSITIONS = 4
SAMPLES_PER_SPAN = 4
# Longer items are indexed in equal parts, at least one of which has at most the mean edit count.
# A walk advances on half of its steps on average, so it covers about this many words.
PART_WORDS = max(STEPS) // 2
# Recall is measured with the edits confined to each of these leading fractions of an item's parts.
PROBE_EDIT_RANGES = (1.0, 0.5, 0.25)
MIN_PROBES = 4000
MAX_WALKS = 200


def embed(words: np.ndarray, seed: int, steps: Sequence[int]) -> dict[int, np.ndarray]:
    """Return the position of the walk from each word after each of the ascending ``steps``."""
    size = len(words) + max(steps) + 1
    # Each word's hash supplies one random bit for each of the 64 steps.
    hashes = np.pad(mix64(words ^ mix64(np.array([seed]))), (0, size - len(words)))
    random_bits = np.ascontiguousarray(
        hashes.view(np.uint8).reshape(size, 8).T[: (max(steps) + 7) // 8]
    )
    positions = np.arange(len(words))
    positions_by_step = {}
    for start_step, end_step in itertools.pairwise([0, *steps]):
        # In reverse step order each word depends only on its neighbour, which avoids lookups.
        displacement = np.zeros(size, np.uint8)
        for step in reversed(range(start_step, end_step)):
            delta = displacement[1:] - displacement[:-1]
            delta += 1
            delta *= random_bits[step // 8, :-1] >> step % 8 & 1
            displacement[:-1] += delta
        positions_by_step[end_step] = positions = positions + displacement.take(
            positions, mode="clip"
        )
    return positions_by_step


def compute_lsh_keys(
    words: np.ndarray,
    positions_by_step: Mapping[int, np.ndarray],
    samples: Sequence[Sequence[int]],
) -> Iterator[np.ndarray]:
    """For each sample of steps, hash the words that each walk emits at those steps."""
    symbols = words.astype(np.uint32)
    multipliers = mix64(np.arange(max(STEPS) + 1)).astype(np.uint32) | 1
    terms = {
        step: symbols.take(pos, mode="clip") * multipliers[step]
        for step, pos in positions_by_step.items()
    }
    return (
        sum((terms[step] for step in rest), terms[first]) for first, *rest in samples
    )


@dataclass(frozen=True)
class Table:
    """An LSH table for one random walk: its seed, sampled steps and sorted item keys."""

    seed: int
    samples: Sequence[Sequence[int]]
    keys: np.ndarray
    items: np.ndarray

    @staticmethod
    def build(
        words: np.ndarray, offsets: np.ndarray, item_indices: np.ndarray, seed: int
    ) -> "Table":
        """Index the items at ``item_indices`` using a new random walk and new step samples."""
        lengths = np.diff(offsets)[item_indices]
        n_parts = -(-lengths // PART_WORDS)
        part_items = np.repeat(item_indices, n_parts)
        part_sizes = np.repeat(lengths // n_parts, n_parts)
        starts = offsets[part_items] + ranges(0, n_parts) * part_sizes
        positions_by_step = {
            step: pos[starts] for step, pos in embed(words, seed, STEPS).items()
        }
        span_indices = (
            sum(positions_by_step[span] < starts + part_sizes for span in SPANS) - 1
        )
        rng = np.random.default_rng(seed)
        samples = []
        keys = []
        items = []
        for span_idx in np.unique(span_indices):
            span_samples = sorted(
                {_sample_steps(rng, SPANS[span_idx]) for _ in range(SAMPLES_PER_SPAN)}
            )
            samples += span_samples
            for sample, sample_keys in zip(
                span_samples, compute_lsh_keys(words, positions_by_step, span_samples)
            ):
                # A stalled walk samples the same word repeatedly, causing excessive collisions.
                n_moves = np.count_nonzero(
                    np.diff([positions_by_step[step] for step in sample], axis=0), 0
                )
                is_usable = (span_indices == span_idx) & (
                    n_moves >= np.minimum(part_sizes // 3, 2)
                )
                keys.append(sample_keys[is_usable])
                items.append(part_items[is_usable])
        keys = np.concatenate(keys)
        items = np.concatenate(items)
        return Table(seed, samples, np.sort(keys), items[np.argsort(keys)])

    def collisions(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the item index and window start position of each collision in any sample."""
        positions_by_step = embed(
            words, self.seed, sorted(set(itertools.chain(*self.samples)))
        )
        shift = 32 - min(len(self.keys).bit_length() + 6, 22)
        prefix_filter = np.zeros(1 << 32 - shift, bool)
        prefix_filter[self.keys >> shift] = True
        hits = []
        for sample, keys in zip(
            self.samples, compute_lsh_keys(words, positions_by_step, self.samples)
        ):
            starts = np.flatnonzero(prefix_filter.take(keys >> shift, mode="clip"))
            starts = starts[self._holds(keys[starts])]
            starts = starts[
                positions_by_step[sample[-1]][starts]
                < offsets[segment_ids_at(offsets, starts) + 1]
            ]
            bucket_starts = np.searchsorted(self.keys, keys[starts])
            n_items = (
                np.searchsorted(self.keys, keys[starts], side="right") - bucket_starts
            )
            hits.append(
                np.stack(
                    [
                        self.items[ranges(bucket_starts, n_items)],
                        np.repeat(starts, n_items),
                    ]
                )
            )
        return np.hstack(hits)

    def _holds(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys


def build_lsh_tables(
    words: np.ndarray, offsets: np.ndarray, max_edits: np.ndarray, target_recall: float
) -> list[Table]:
    """Add tables until every item size class reaches ``target_recall`` at its maximum distance.

    Recall is measured on copies of the items with ``max_edits`` random edits each. Edits are either
    spread uniformly or, in separate probes, concentrated at the start of each part, which every
    walk visits. Closer matches have higher recall, and exact matches are always found.
    """
    lengths = np.diff(offsets)
    probe_items = np.resize(np.arange(len(lengths)), max(MIN_PROBES, len(lengths)))
    range_ids = np.repeat(np.arange(len(PROBE_EDIT_RANGES)), len(probe_items))
    probe_items = np.tile(probe_items, len(PROBE_EDIT_RANGES))
    edit_ranges = np.take(PROBE_EDIT_RANGES, range_ids)
    probes, probe_offsets = _make_edited_copies(
        words, offsets, probe_items, max_edits[probe_items], edit_ranges
    )
    is_indexed = np.zeros(len(lengths), bool)
    size_class = np.log2(lengths).astype(np.int64)
    is_found = np.zeros(len(probe_items), bool)
    pending_items = np.arange(len(lengths))
    tables = []
    while len(pending_items):
        if len(tables) == MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks don't reach a recall of {target_recall}."
            )
        tables.append(Table.build(words, offsets, pending_items, len(tables)))
        items, starts = tables[-1].collisions(probes, probe_offsets)
        probe_ids = segment_ids_at(probe_offsets, starts)
        is_found[probe_ids[probe_items[probe_ids] == items]] = True
        strata = size_class[probe_items] * len(PROBE_EDIT_RANGES) + range_ids
        shortfall = np.bincount(strata, target_recall - is_found).reshape(
            -1, len(PROBE_EDIT_RANGES)
        )
        is_indexed[tables[-1].items] = True
        pending_items = np.flatnonzero(
            (shortfall[size_class] > 0).any(axis=1) | ~is_indexed
        )
    return tables


def _sample_steps(rng: np.random.Generator, span: int) -> tuple[int, ...]:
    """Sample steps far enough apart to mostly hit different words, if the span allows it."""
    spacing = min(max(span // 4, 1), 4)
    steps = [step for step in STEPS if step <= span and step % spacing == 0]
    return tuple(sorted(rng.permutation(steps)[:SAMPLED_POSITIONS].tolist()))


def _make_edited_copies(
    words: np.ndarray,
    offsets: np.ndarray,
    items: np.ndarray,
    n_edits: np.ndarray,
    edit_ranges: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return copies of ``items`` with random word deletions, substitutions and insertions.

    For each copy, ``edit_ranges`` gives the leading fraction of each part that is edited first.
    """
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)[items]
    copy_ids = segment_ids(lengths_to_offsets(lengths))
    positions = ranges(0, lengths)
    part_sizes = (lengths // -(-lengths // PART_WORDS))[copy_ids]
    out_of_range = positions % part_sizes >= edit_ranges[copy_ids] * part_sizes
    is_edited = np.zeros(len(copy_ids), bool)
    is_edited[np.argsort(2 * copy_ids + out_of_range + rng.random(len(copy_ids)))] = (
        positions < n_edits[copy_ids]
    )
    repeats = np.where(is_edited, rng.integers(0, 3, len(copy_ids)), 1)
    copies = np.repeat(words[ranges(offsets[items], lengths)], repeats)
    word_offsets = lengths_to_offsets(repeats)
    noise_positions = word_offsets[1:][is_edited & (repeats > 0)] - 1
    copies[noise_positions] = mix64(noise_positions)
    return copies, word_offsets[lengths_to_offsets(lengths)]

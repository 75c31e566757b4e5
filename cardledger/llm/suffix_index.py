"""An incremental suffix index, stored as suffix arrays of geometrically increasing size."""

from dataclasses import dataclass

import numpy as np

from cardledger.llm.arrays import run_start_mask

SCAN_SUFFIXES = 1 << 13


@dataclass(frozen=True)
class SuffixArrayLevel:
    """A suffix array and the number of batches merged into it."""

    suffixes: np.ndarray
    n_batches: int


class SuffixIndex:
    """Suffix arrays over an append-only text, sorted by each suffix's first ``depth`` bytes.

    Uses the logarithmic method of Bentley and Saxe: each batch becomes a level, and levels with the
    same number of batches are merged. ``n`` batches therefore produce at most ``log2(n) + 1``
    levels, which also bounds how often a suffix is merged. Suffixes are deduplicated on their first
    ``depth`` bytes, keeping the earliest.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArrayLevel] = []
        self._text = bytearray()

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Append ``text`` and index its suffixes at ``starts``.

        ``starts`` must be ascending, and each suffix must have at least ``depth`` bytes. Returns a
        mask of the suffixes whose first ``depth`` bytes match an earlier suffix from any batch,
        including this one.
        """
        offset = len(self._text)
        self._text += text
        prefixes = self._prefixes(offset + starts)
        order = np.argsort(prefixes, kind="stable")
        new_indices = order[run_start_mask(prefixes[order])]
        for level in self.levels:
            new_indices = new_indices[
                ~self._merge_scan(level.suffixes, offset + starts[new_indices])[1]
            ]
        level = SuffixArrayLevel(offset + starts[new_indices], 1)
        while self.levels and self.levels[-1].n_batches == level.n_batches:
            old_suffixes = self.levels.pop().suffixes
            positions, _ = self._merge_scan(old_suffixes, level.suffixes)
            level = SuffixArrayLevel(
                np.insert(old_suffixes, positions, level.suffixes), 2 * level.n_batches
            )
        self.levels.append(level)
        matched = np.ones(len(starts), bool)
        matched[new_indices] = False
        return matched

    def _prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        n_windows = max(len(self._text) - self.depth + 1, 0)
        return np.ndarray(n_windows, f"S{self.depth}", self._text, strides=1)[suffixes]

    def _merge_scan(
        self, old: np.ndarray, new: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``new`` suffix's insertion point in ``old`` and whether it already exists."""
        positions = np.full(len(new), len(old))
        matched = np.zeros(len(new), bool)
        i = j = 0
        old_chunk = new_chunk = self._prefixes(old[:0])
        while i < len(old) and j < len(new):
            old_chunk = (
                old_chunk
                if len(old_chunk)
                else self._prefixes(old[i : i + SCAN_SUFFIXES])
            )
            new_chunk = (
                new_chunk
                if len(new_chunk)
                else self._prefixes(new[j : j + SCAN_SUFFIXES])
            )
            count = np.searchsorted(new_chunk, old_chunk[-1:], side="right")[0]
            indices = np.searchsorted(old_chunk, new_chunk[:count])
            positions[j : j + count], matched[j : j + count] = (
                i + indices,
                old_chunk[indices] == new_chunk[:count],
            )
            j, new_chunk = j + count, new_chunk[count:]
            if len(new_chunk):
                i, old_chunk = i + len(old_chunk), old_chunk[:0]
        return positions, matched

"""Per-text statistics used by the quality rules and the quality classifier."""

import numpy as np

from cardledger.llm.arrays import (
    SortedHashIndex,
    counts,
    run_start_mask,
    mix64,
    rolling_reduce,
    sums,
    valid_window_mask,
)
from cardledger.llm.texts import Texts, Tokens

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

BASE_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_base_counts(
    texts: Texts, words: Tokens, word_hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the ``BASE_COUNTS_SCHEMA`` columns from the texts, their words and word hashes.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the ``SYMBOLS`` characters.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line of the same text.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    """
    continuation_bytes = counts(texts.between("\x80", "\xbf"), texts.offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": counts(texts.among(SYMBOLS), texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(word_hashes, words.offsets),
    }


def salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with their text's index so that they only match within the same text."""
    return hashes + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))


def _count_duplicate_lines(texts: Texts, words: Tokens) -> np.ndarray:
    lines = texts.split(texts.among("\n"))
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[
        np.unique(
            salt_hashes_by_text(lines.hashes(), lines.offsets), return_index=True
        )[1]
    ] = False
    return counts(is_duplicate, lines.offsets)


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_starts = np.flatnonzero(valid_window_mask(offsets, REPEAT_WINDOW))
    window_hashes = rolling_reduce(
        salt_hashes_by_text(word_hashes, offsets), REPEAT_WINDOW
    )[window_starts]
    sorted_hashes = np.sort(window_hashes)
    is_repeated = (
        SortedHashIndex(np.unique(sorted_hashes[~run_start_mask(sorted_hashes)])).find(
            window_hashes
        )
        >= 0
    )
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[window_starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return counts(is_covered, offsets)

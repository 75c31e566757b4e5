"""Remove every occurrence of repeated passages from a corpus, using Aho-Corasick automata.

1. Candidate windows with a repeated anchor (see ``blocks``) are confirmed by counting fingerprints.
2. Each repeated passage is covered with phrases that are one window long.
3. Each block's distinct phrases are compiled into an automaton that scans all of its documents.
   Automaton size is therefore bounded by block size, however much duplication the corpus has.

Each word is hashed to one letter to keep the automaton small, so matches are then verified against
the actual words.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardledger.llm.arrays import (
    SortedHashIndex,
    merge_spans,
    lengths_to_offsets,
    ranges,
    rolling_reduce,
    spans_to_mask,
    valid_window_mask,
)
from cardledger.llm.batches import spans_to_list_array, to_hashes
from cardledger.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Runs,
    compute_anchor_runs,
    filter_duplicate_keys,
)
from cardledger.llm.texts import Texts, Tokens

LETTER_BITS = 4


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    This includes the first occurrence and repeats within a document. Windows are matched against
    the original input and never cross document boundaries. Adds ``n_words`` and ``removed`` (the
    maximal removed spans, as word offsets), and sets ``text`` to the remaining words joined by
    single spaces. Existing columns with these names are replaced; all others are preserved.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats.
    """
    blocks = Blocks.deal(docs, block_bytes)
    phrases = find_duplicate_phrases(blocks, window)
    schema = "text string, n_words long, removed array<struct<start:long,end:long>>"
    return blocks.finish(partial(_remove_phrases, window), schema, phrases)


def find_duplicate_phrases(blocks: Blocks, window: int) -> DataFrame:
    """Return, per ``block``, duplicate windows (``phrase``) that cover all of its repeated text."""

    def compute_block_runs(block: pa.Table) -> Runs:
        words = _tokenize_block(block)
        return _compute_word_runs(words.hashes(), words.offsets, window)

    anchors = blocks.recurring_anchors(compute_block_runs)
    window_counts = blocks.apply(
        partial(_count_windows, window), "key long, anchor int, n long", anchors
    )
    confirmed = filter_duplicate_keys(window_counts, "key", "anchor").select(
        "block", "key"
    )
    return blocks.apply(
        partial(_select_covering_windows, window), "phrase string", confirmed
    )


def _tokenize_block(block: pa.Table) -> Tokens:
    return Texts.of(block["text"]).words()


def _compute_word_runs(hashes: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    return compute_anchor_runs(hashes, offsets, window, window // 2 + 1)


def _count_windows(window: int, block: pa.Table, anchors: pa.Table) -> dict:
    """Count the block's candidate windows, keyed by a 64-bit fingerprint and 32 anchor bits."""
    words = _tokenize_block(block)
    hashes = words.hashes()
    runs = _compute_word_runs(hashes, words.offsets, window)
    runs = runs[runs.totals(anchors) > 0]
    fingerprints = rolling_reduce(hashes, window)[ranges(runs.starts, runs.n_windows)]
    keys, first_indices, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    anchor = np.repeat(runs.anchors.astype(np.int32), runs.n_windows)[first_indices]
    return {"key": keys.view(np.int64), "anchor": anchor, "n": counts}


def _select_covering_windows(window: int, block: pa.Table, confirmed: pa.Table) -> dict:
    """Cover each run of duplicate windows by sampling at stride ``window`` and adding the last."""
    words = _tokenize_block(block)
    key_indices = SortedHashIndex(to_hashes(confirmed["key"])).find(
        rolling_reduce(words.hashes(), window)
    )
    starts = np.flatnonzero(
        (key_indices >= 0) & valid_window_mask(words.offsets, window)
    )
    run_starts, run_ends = merge_spans(starts, starts + 1, words.offsets)
    phrase_starts = np.union1d(
        starts[ranges(0, run_ends - run_starts) % window == 0], run_ends - 1
    )
    lengths = np.full(len(phrase_starts), window)
    return {
        "phrase": pc.unique(
            words.joined(ranges(phrase_starts, lengths), lengths_to_offsets(lengths))
        )
    }


def _remove_phrases(window: int, block: pa.Table, phrases: pa.Table) -> dict:
    words = _tokenize_block(block)
    hits = (
        _find_phrase_starts(phrases["phrase"], words, window)
        if len(phrases)
        else np.zeros(0, np.int64)
    )
    starts, ends = merge_spans(hits, hits + window, words.offsets)
    kept_indices = np.flatnonzero(~spans_to_mask(starts, ends, len(words.starts)))
    return {
        "text": words.joined(
            kept_indices, np.searchsorted(kept_indices, words.offsets)
        ),
        "n_words": np.diff(words.offsets),
        "removed": spans_to_list_array(starts, ends, words.offsets),
    }


def _encode_as_letters(words: Tokens) -> str:
    return (
        ((words.hashes() >> 64 - LETTER_BITS).astype(np.uint8) + ord("a"))
        .tobytes()
        .decode()
    )


def _find_phrase_starts(
    phrases: pa.ChunkedArray, words: Tokens, window: int
) -> np.ndarray:
    """Return the starting word index of every occurrence of the given phrases."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    encoded_phrases = _encode_as_letters(Texts.of(phrases).words())
    for start in range(0, len(encoded_phrases), window):
        automaton.add_word(encoded_phrases[start : start + window])
    automaton.make_automaton()
    hits = (
        np.fromiter(
            (end for end, _ in automaton.iter(_encode_as_letters(words))), np.int64
        )
        - window
        + 1
    )
    hits = hits[valid_window_mask(words.offsets, window)[hits]]

    phrase_set = set(phrases.cast(pa.binary()).to_numpy())
    n_words = len(words.starts)
    joined_text = (
        words.joined(np.arange(n_words), np.array([0, n_words]))
        .cast(pa.binary())[0]
        .as_py()
    )
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    hit_spans = map(slice, byte_offsets[hits], byte_offsets[hits + window] - 1)
    return hits[
        np.fromiter((joined_text[span] in phrase_set for span in hit_spans), bool)
    ]

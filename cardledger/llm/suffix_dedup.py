"""Remove long byte sequences that already occur earlier in the corpus.

Texts are split into overlapping pieces, one per run of windows with a repeated anchor (see
``blocks``). Pieces are partitioned by anchor, so identical windows land in the same shard. Each
shard processes its pieces in corpus order, batch by batch, and a ``SuffixIndex`` compares their
actual bytes.

A hot anchor would skew its shard, so its pieces are split again using longer anchors. Pieces of the
hottest anchors are split into single windows, which are distributed across all shards.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import (
    run_start_mask,
    merge_spans,
    mix64,
    lengths_to_offsets,
    segment_ids_at,
    ranges,
    spans_to_mask,
    sums,
)
from cardledger.llm.batches import split_batches, spans_to_list_array
from cardledger.llm.blocks import BLOCK_BYTES, Blocks, Runs, compute_anchor_runs
from cardledger.llm.suffix_index import SuffixIndex
from cardledger.llm.texts import Texts

# Maps the maximum run count of the shortest anchor to the anchor/window length ratio to use.
ANCHOR_SHARES = {2_000: 0.32, 200_000: 0.84, np.inf: 1.0}
BATCH_BYTES = 1 << 21

_PLACE = ["doc_id", "text_hash", "start"]
_PIECES = "route long, doc_id long, text_hash long, start long, end long, text binary"


def remove_earlier_matches(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Matches are found in the original input, may overlap, and never cross document boundaries. Adds
    ``n_bytes``, ``removed`` (the maximal removed byte spans) and ``kept`` (the remaining bytes), and
    sets ``text`` to the decoded ``kept`` bytes, dropping any partially removed character. Existing
    columns with these names are replaced; all others are preserved.

    Null text is treated as empty. Null ids sort first, and ties on id are broken by text hash. Rows
    with the same id and text are treated as one document and get the same result.
    """
    blocks = Blocks.deal(docs, block_bytes)
    anchors = blocks.recurring_anchors(
        lambda block: _compute_byte_runs(_deduplicate_documents(block)[1], min_bytes)
    )
    pieces = blocks.apply(
        partial(_extract_candidate_pieces, min_bytes), _PIECES, anchors
    )
    matches = (
        pieces.repartition(blocks.n_tasks, "route")
        .withColumn("shard", F.pmod("route", blocks.count // blocks.n_tasks))
        .sortWithinPartitions("shard", *_PLACE)
        .select("shard", "block", "start", "end", "text")
        .mapInArrow(partial(_scan_shards, min_bytes), "block int, start long, end long")
    )
    schema = "text string, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return blocks.finish(_remove_spans, schema, matches)


def _deduplicate_documents(block: pa.Table) -> tuple[pa.Table, Texts, np.ndarray]:
    """Return the distinct documents in corpus order, their texts, and each row's document index."""
    sort_keys = [("doc_id", "ascending"), ("text_hash", "ascending")]
    order = pc.sort_indices(block, sort_keys, null_placement="at_start").to_numpy()
    doc_ids = np.array(block["doc_id"].to_pylist(), object)
    is_first = run_start_mask(doc_ids[order]) | run_start_mask(
        block["text_hash"].to_numpy()[order]
    )
    documents = block.select(["doc_id", "text_hash", "text"]).take(order[is_first])
    return (
        documents,
        Texts.of(documents["text"]),
        (np.cumsum(is_first) - 1)[np.argsort(order)],
    )


def _compute_byte_runs(
    texts: Texts, width: int, anchor_ratio: float = min(ANCHOR_SHARES.values())
) -> Runs:
    return compute_anchor_runs(
        texts.data, texts.offsets, width, max(round(anchor_ratio * width), 1)
    )


def _reanchor_runs(texts: Texts, runs: Runs, width: int, anchor_ratio: float) -> Runs:
    """Regroup the windows of ``runs`` into new runs, using a different anchor length."""
    starts, ends = merge_spans(runs.starts, runs.starts + runs.n_windows, texts.offsets)
    lengths = ends - starts + width - 1
    positions = ranges(starts, lengths)
    new_runs = _compute_byte_runs(
        Texts(texts.data[positions], lengths_to_offsets(lengths)), width, anchor_ratio
    )
    return Runs(positions[new_runs.starts], new_runs.n_windows, new_runs.anchors)


def _extract_candidate_pieces(
    width: int, block: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Return the block's candidate duplicate pieces, with offsets relative to the block start.

    A piece that repeats within the block has its text shuffled only once. Later copies are known
    duplicates, so they are emitted as merged spans with no text and an arbitrary partition key.
    """
    documents, texts, _ = _deduplicate_documents(block)
    data = texts.data.tobytes()
    runs = _compute_byte_runs(texts, width)
    anchor_counts = runs.totals(anchors)

    def build_table(
        partition_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: list
    ) -> pa.Table:
        doc_keys = documents.select(["doc_id", "text_hash"]).take(
            segment_ids_at(texts.offsets, starts)
        )
        columns = [
            partition_keys.view(np.int64),
            *doc_keys.columns,
            starts,
            ends,
            pa.array(text, pa.binary()),
        ]
        return pa.table(columns, ["route", *_PLACE, "end", "text"])

    tables = []
    for lower, upper in itertools.pairwise([1, *ANCHOR_SHARES]):
        tier_runs = runs[(anchor_counts > lower) & (anchor_counts <= upper)]
        if lower > 1:
            tier_runs = _reanchor_runs(texts, tier_runs, width, ANCHOR_SHARES[upper])
        starts, ends = (
            tier_runs.starts,
            tier_runs.starts + tier_runs.n_windows + width - 1,
        )
        first_indices = {}
        for i, span in enumerate(map(slice, starts, ends)):
            first_indices.setdefault(data[span], i)
        is_first = np.zeros(len(starts), bool)
        is_first[list(first_indices.values())] = True
        tables.append(
            build_table(
                tier_runs.anchors[is_first],
                starts[is_first],
                ends[is_first],
                list(first_indices),
            )
        )
        starts, ends = merge_spans(starts[~is_first], ends[~is_first], texts.offsets)
        tables.append(
            build_table(mix64(starts + len(data)), starts, ends, [b""] * len(starts))
        )
    return pa.concat_tables(tables)


def _scan_shards(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan a partition's shards sequentially. There are about as many shards as blocks overall."""
    shard_batches = (
        (shard, batch.filter(pc.equal(batch["shard"], shard)).drop_columns("shard"))
        for batch in batches
        for shard in pc.unique(batch["shard"]).to_pylist()
    )
    for _, group in itertools.groupby(shard_batches, key=lambda pair: pair[0]):
        yield from _scan_shard(width, (batch for _, batch in group))


def _scan_shard(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a shard's pieces that duplicate earlier content in the shard."""
    index, seen = SuffixIndex(width), {b""}
    for batch in split_batches(batches, BATCH_BYTES):
        # A previously seen piece is a full match and adds no new suffixes to the index.
        new_pieces = {}
        for row, piece in enumerate(batch["text"].to_numpy(zero_copy_only=False)):
            if piece not in seen:
                seen.add(piece)
                new_pieces[row] = piece
        new_rows = np.array(list(new_pieces), np.int64)
        spans = batch.drop_columns("text")
        yield spans.take(np.delete(np.arange(len(batch)), new_rows))
        offsets = lengths_to_offsets([len(piece) for piece in new_pieces.values()])
        window_starts = ranges(offsets[:-1], np.diff(offsets) - width + 1)
        match_starts = window_starts[
            index.add(b"".join(new_pieces.values()), window_starts)
        ]
        starts, ends = merge_spans(match_starts, match_starts + width, offsets)
        piece = segment_ids_at(offsets, starts)
        spans = spans.take(new_rows[piece])
        shift = spans["start"].to_numpy() - offsets[piece]
        yield pa.record_batch(
            [spans["block"], starts + shift, ends + shift], spans.schema
        )


def _remove_spans(block: pa.Table, matches: pa.Table) -> dict:
    _, texts, doc_indices = _deduplicate_documents(block)
    starts, ends = (matches[name].to_numpy() for name in ("start", "end"))
    starts, ends = merge_spans(starts, ends, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    offsets = lengths_to_offsets(
        n_bytes - sums(ends - starts, np.searchsorted(starts, texts.offsets))
    )
    data = texts.data[~spans_to_mask(starts, ends, len(texts.data))].tobytes()
    kept_bytes = [data[start:end] for start, end in itertools.pairwise(offsets)]
    return {
        "text": [kept_bytes[i].decode(errors="ignore") for i in doc_indices],
        "n_bytes": n_bytes[doc_indices],
        "removed": spans_to_list_array(starts, ends, texts.offsets).take(doc_indices),
        "kept": [kept_bytes[i] for i in doc_indices],
    }

"""Substring deduplication using fixed-size blocks as anchors.

Every passage of `min_words` words contains a complete block of half that length, regardless of block
alignment. It is therefore enough to index each document's non-overlapping blocks (the anchors):

1. Probe the index with the rolling hash at every word position. A probe is a hit if it matches an anchor in
   an earlier document.
2. Extend the hits and their matching anchors in both directions to all surrounding `min_words` windows, and
   keep the windows that also occur in an earlier document. This takes the minimum `doc_id` per window, with
   no pairwise comparison.
3. Merge overlapping windows into maximal duplicate spans and remove them.

The index is sharded by hash and never broadcast. Entries are packed for the shuffle into one row per
document slice and shard. Each slice resolves its own duplicates first and emits each hash for only one
document, so even a passage shared by a third of the corpus causes no shard skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    collect_list,
    expr,
    inline,
    octet_length,
    struct,
)

from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.llm.corpus import (
    alias_columns,
    row_key,
    sanitized_text,
    with_lookup_columns,
)
from crowdgauge.llm.shards import (
    INDEXED,
    PROBE,
    SETTLED,
    Batches,
    map_reduce_shards,
    pack_entries,
    unpack_entries,
)
from crowdgauge.llm.tasks import (
    apply_text_udf,
    prepare_workers,
    iter_sliced_batches,
    make_struct_array,
)
from crowdgauge.llm.words import (
    MULTIPLIERS,
    RollingHash,
    TokenizedTexts,
    window_coverage_mask,
    counts_to_offsets,
    find_runs,
    mix64,
)
from crowdgauge.operators.joins import lookup_join, get_shuffle_partitions
from crowdgauge.sources.scratch import materialize

# Target shard sizes: bytes of input text for the anchor index, and window count for the extension stage.
_TEXT_BYTES_PER_SHARD = 2**27
_WINDOWS_PER_SHARD = 2**21
_SLICE_BYTES = 2**22

# Collisions on the 32-bit probe key only cause an unnecessary extension; they do not affect correctness.
_BLOCK_ENTRY = np.dtype([("key", "<u4"), ("doc_id", "<i8"), ("place", "<i4")])
_WINDOW_ENTRY = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("text_tag", "<i4"), ("place", "<i4")]
)

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_DEDUP_RESULT = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN)),
    ]
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every window of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input. Adds `n_words`, `n_removed` and `removed`, which lists the maximal duplicate spans as
    (start, end) word positions with an exclusive end. Whitespace around the remaining words is preserved.

    Texts with nothing to remove, including nulls, are unchanged. Rows with a null id are excluded from
    matching, and rows that share an id are not deduplicated against each other. Windows are considered equal
    if they have the same 64-bit hash and the same shard, which is assigned by a second hash.
    """
    if min_words < 1:
        raise ValueError(f"A passage needs at least one word, got {min_words}")
    prepare_workers(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(
        *alias_columns(row_key()), sanitized_text().alias("text")
    )
    block = (min_words + 1) // 2
    duplicates_df = _extend_hits(texts, _find_hits(texts, block), block, min_words)

    def build_columns(match: Column) -> dict[str, Column]:
        result = apply_text_udf(
            docs.sparkSession,
            partial(_remove_windows, min_words=min_words),
            _DEDUP_RESULT,
            match["places"],
        )
        return {
            **{name: result[name] for name in _DEDUP_RESULT.names},
            "text": coalesce(result["text"], "text"),
        }

    return with_lookup_columns(docs, duplicates_df, row_key(), build_columns)


def _find_hits(texts: DataFrame, block: int) -> DataFrame:
    """Return a `places` bitmap per document of the blocks where a hit starts or that a later document matches."""
    text_bytes = texts.agg(coalesce_zero(F.sum(octet_length("text")))).first()[0]
    shards = max(
        get_shuffle_partitions(texts.sparkSession), text_bytes // _TEXT_BYTES_PER_SHARD
    )
    mapper = partial(_emit_blocks, block=block, shards=shards)
    return _aggregate_position_bitmaps(
        map_reduce_shards(
            texts.drop("text_tag"),
            mapper,
            _probe_anchors,
            shards,
            "doc_id bigint, place int",
        )
    )


def _extend_hits(
    texts: DataFrame, hits_df: DataFrame, block: int, min_words: int
) -> DataFrame:
    """Return a `places` bitmap per document of the starts of windows that also occur in an earlier document."""
    n_hit_blocks = (
        hits_df.select(inline("places"))
        .agg(coalesce_zero(F.sum(bit_count("bits"))))
        .first()[0]
    )
    shards = max(
        get_shuffle_partitions(texts.sparkSession),
        n_hit_blocks * 2 * block // _WINDOWS_PER_SHARD,
    )
    mapper = partial(
        _emit_candidate_windows, block=block, min_words=min_words, shards=shards
    )
    candidates_df = lookup_join(texts, hits_df, ["doc_id"], how="inner")
    return _aggregate_position_bitmaps(
        map_reduce_shards(
            candidates_df,
            mapper,
            _find_duplicate_windows,
            shards,
            "doc_id bigint, text_tag int, place int",
        )
    )


def _aggregate_position_bitmaps(places: DataFrame) -> DataFrame:
    """Aggregate each document's positions into `places`, a list of 64-bit masks (`bits`) with offsets (`first`)."""
    key_columns = places.drop("place").columns
    bits = expr("bit_or(shiftleft(1L, place % 64)) AS bits")
    masks_df = places.groupBy(*key_columns, expr("place - place % 64 AS first")).agg(
        bits
    )
    return materialize(
        masks_df.groupBy(*key_columns).agg(
            collect_list(struct("first", "bits")).alias("places")
        )
    )


def _emit_blocks(batches: Batches, block: int, shards: int) -> Batches:
    """Emit the first anchor and last probe per hash in each slice of sorted texts.

    Hashes that repeat within a slice are also emitted directly as hits.
    """
    for batch in iter_sliced_batches(batches, _SLICE_BYTES):
        words = TokenizedTexts.as_written(batch["text"])
        text_indices, positions = words.windows(block)
        hashes = RollingHash(words.hashes)(
            words.bounds[text_indices] + positions, block
        )
        doc_ids, (block_indices, offsets) = batch["doc_id"].to_numpy()[
            text_indices
        ], np.divmod(positions, block)
        entries = np.rec.fromarrays([hashes, doc_ids, block_indices], _BLOCK_ENTRY)

        aligned = np.flatnonzero(offsets == 0)
        anchors = aligned[np.unique(hashes[aligned], return_index=True)[1]]
        order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(hashes[order])
        local_hits = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])
        local_hits = local_hits[
            find_runs(text_indices[local_hits], block_indices[local_hits])[0]
        ]

        for role, indices in (
            (INDEXED, np.sort(anchors)),
            (PROBE, np.sort(np.maximum.reduceat(order, run_starts))),
        ):
            yield pack_entries(
                role, entries.take(indices), (hashes[indices] >> np.uint64(32)) % shards
            )
        yield pack_entries(
            SETTLED, entries.take(local_hits), mix64(doc_ids[local_hits]) % shards
        )


class _AnchorIndex:
    """Hash index of one shard's anchors, built once and reused for every batch of probes."""

    def __init__(self, anchors: list[pa.RecordBatch]) -> None:
        earliest = _earliest_ids(anchors)
        self._keys = pd.Index(earliest["key"].to_numpy())
        self._earliest_ids = earliest["doc_id_min"].to_numpy()
        self._was_hit = np.zeros(len(earliest), bool)

    def probe(self, probes: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the probes that match an anchor in an earlier document, and mark those anchors as hit."""
        slots = self._keys.get_indexer(probes["key"].to_numpy())
        hits = (slots >= 0) & (probes["doc_id"].to_numpy() > self._earliest_ids[slots])
        self._was_hit[slots[hits]] = True
        return hits

    def were_hit(self, anchors: pa.RecordBatch) -> np.ndarray:
        return self._was_hit[self._keys.get_indexer(anchors["key"].to_numpy())]


def _probe_anchors(batches: Batches) -> Batches:
    """Hash join one shard's streamed probes against its buffered anchors, yielding both sides of every match."""
    anchors, index = [], None
    for role, entries in unpack_entries(batches, _BLOCK_ENTRY):
        if role == INDEXED:
            anchors.append(entries)
        elif role == SETTLED:
            yield entries.drop_columns("key")
        elif anchors:
            index = index or _AnchorIndex(anchors)
            yield entries.drop_columns("key").filter(index.probe(entries))
    for entries in anchors if index else ():
        yield entries.drop_columns("key").filter(index.were_hit(entries))


def _emit_candidate_windows(
    batches: Batches, block: int, min_words: int, shards: int
) -> Batches:
    """Emit the full-length windows around each hit.

    Among equal windows in a slice, only the earliest document's need a global check; the rest are known duplicates.
    """
    for batch in iter_sliced_batches(batches, _SLICE_BYTES):
        words = TokenizedTexts.as_written(batch["text"])
        near_hit = window_coverage_mask(
            _marked_word_indices(words, batch["places"], block) - (block - 1),
            2 * block - 1,
            len(words),
        )
        text_indices, positions = words.windows(min_words)
        is_candidate = near_hit[words.bounds[text_indices] + positions]
        text_indices = text_indices[is_candidate]
        positions = positions[is_candidate]
        starts = words.bounds[text_indices] + positions
        keys, shard_hashes = (
            RollingHash(words.hashes, base)(starts, min_words) for base in MULTIPLIERS
        )
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        tags = batch["text_tag"].to_numpy()[text_indices]

        order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[order])
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = doc_ids[order] > np.repeat(
            np.minimum.reduceat(doc_ids[order], run_starts), run_lengths
        )
        keys[is_duplicate] = 0
        entries = np.rec.fromarrays([keys, doc_ids, tags, positions], _WINDOW_ENTRY)
        yield pack_entries(
            INDEXED,
            entries.compress(~is_duplicate),
            shard_hashes[~is_duplicate] % shards,
        )
        yield pack_entries(
            SETTLED,
            entries.compress(is_duplicate),
            mix64(doc_ids[is_duplicate]) % shards,
        )


def _find_duplicate_windows(batches: Batches) -> Batches:
    """Yield the windows in one shard that also occur in a document with a smaller id."""
    windows = []
    for role, entries in unpack_entries(batches, _WINDOW_ENTRY):
        if role == SETTLED:
            yield entries.drop_columns("key")
        else:
            windows.append(entries)
    if windows:
        index = _earliest_ids(windows)
        entries = pa.concat_batches(windows)
        min_doc_ids = index["doc_id_min"].take(
            pc.index_in(entries["key"], index["key"])
        )
        yield entries.drop_columns("key").filter(
            pc.greater(entries["doc_id"], min_doc_ids)
        )


def _earliest_ids(entries: list[pa.RecordBatch]) -> pa.RecordBatch:
    grouped = (
        pa.Table.from_batches(entries)
        .group_by("key", use_threads=False)
        .aggregate([("doc_id", "min")])
    )
    return pa.concat_batches(grouped.to_batches())


def _marked_word_indices(
    words: TokenizedTexts, places: pa.ListArray, words_per_bit: int = 1
) -> np.ndarray:
    """Convert the set bits in each text's `places` bitmap to indices into `words`."""
    text_indices = np.repeat(
        np.arange(len(places)), pc.list_value_length(places).fill_null(0).to_numpy()
    )
    offsets, bits = (field.to_numpy() for field in places.flatten().flatten())
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    text_indices = text_indices[set_bits // 64]
    word_indices = (
        words.bounds[text_indices]
        + (offsets[set_bits // 64] + set_bits % 64) * words_per_bit
    )
    return word_indices[word_indices < words.bounds[text_indices + 1]]


def _remove_windows(
    texts: pa.Array, places: pa.ListArray, min_words: int
) -> pa.StructArray:
    """Remove the windows starting at `places` from each text. The `text` field is null if nothing was removed."""
    words = TokenizedTexts.as_written(texts)
    is_removed = window_coverage_mask(
        _marked_word_indices(words, places), min_words, len(words)
    )
    n_removed = np.diff(counts_to_offsets(is_removed)[words.bounds])
    deduped_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for text_index in np.flatnonzero(n_removed):
        word_slice = slice(*words.bounds[text_index : text_index + 2])
        span_bounds = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        start = words.text_starts[text_index]
        end = words.text_starts[text_index + 1] - 1
        byte_offsets = [
            start,
            *np.append(words.starts[word_slice], end)[span_bounds],
            end,
        ]
        deduped_texts[text_index] = b"".join(
            words.data[lo:hi] for lo, hi in zip(byte_offsets[::2], byte_offsets[1::2])
        )
        spans[text_index] = list(
            zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
        )
    return make_struct_array(
        _DEDUP_RESULT, deduped_texts, words.counts, n_removed, spans
    )

"""Benchmark decontamination by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Documents and benchmark items are joined on seeds: shared n-grams of `min_tile` words. Pairs whose seeds could
reach the coverage threshold are tiled by repeatedly marking the longest common word sequence that no tile
covers yet. Tiles may appear in any order, so an item is detected even if its sentences were reordered or
interleaved with other text.

The seed join is a map-side hash join, so the corpus is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.llm.corpus import (
    alias_columns,
    temp_column_name,
    sanitized_text,
    with_lookup_columns,
)
from crowdgauge.llm.tasks import apply_text_udf
from crowdgauge.llm.words import (
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    find_runs,
    expand_group_indices,
)
from crowdgauge.operators.joins import get_broadcast_limit
from crowdgauge.sources.scratch import materialize

# Upper bound on index size per byte of text, reached when every word is a single letter.
_INDEX_BYTES_PER_TEXT_BYTE = 20
_PREFILTER_SLOTS_PER_SEED = 16

_TILE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
)
_LEAKS = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE)),
        ]
    )
)

Tile = tuple[int, int, int]


@dataclass(frozen=True)
class TilingConfig:
    """Leak thresholds: tiles of at least `min_tile` words must cover at least `min_coverage` of an item's words."""

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"Tiles need a word and the coverage must lie in (0, 1], got {self}"
            )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`: the `item_id`, `coverage` and `tiles` of each item found in the text.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased alphanumeric sequences, and tile
    offsets are word positions. Leaks are sorted by descending coverage, then by item. Duplicate items count
    once, items without an id are reported with a null id, and items whose text is null or shorter than
    `min_tile` words never match. Each row's result depends only on its text; null and empty texts are clean.
    """
    return _with_leaks(docs, benchmark, config, "leaks").withColumn(
        "contaminated", size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving the input schema."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs, benchmark, config, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig, output_col: str
) -> DataFrame:
    """Add each document's leaks as `output_col`.

    If the index would exceed the broadcast limit, the benchmark is split into blocks, with one corpus scan each.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    )
    num_items, text_bytes = items.agg(
        F.count("*"), coalesce_zero(F.sum(octet_length("text") + 1))
    ).first()
    num_blocks = min(
        num_items,
        text_bytes * _INDEX_BYTES_PER_TEXT_BYTE // max(get_broadcast_limit(spark), 1)
        + 1,
    )

    def find_leaks(block: DataFrame) -> Column:
        return apply_text_udf(
            spark, _SeedIndex(block.distinct().toArrow(), config).leaks, _LEAKS
        )

    if num_blocks <= 1:
        return docs.withColumn(output_col, _sort_leaks_by_coverage(find_leaks(items)))
    join_key = {"digest": sha2(sanitized_text(), 256)}
    blocks = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    block_leaks = [
        materialize(
            docs.select(
                *alias_columns(join_key), explode(find_leaks(block)).alias("leak")
            )
        )
        for block in blocks
    ]
    leaks_by_digest = (
        reduce(DataFrame.union, block_leaks)
        .groupBy(*join_key)
        .agg(collect_set("leak").alias("leaks"))
    )
    return with_lookup_columns(
        docs,
        materialize(leaks_by_digest),
        join_key,
        lambda row: {
            output_col: coalesce(_sort_leaks_by_coverage(row["leaks"]), array())
        },
    )


def _sort_leaks_by_coverage(leaks: Column) -> Column:
    ranked = transform(
        leaks,
        lambda leak: struct((-leak["coverage"]).alias("rank"), leak.alias("leak")),
    )
    return sort_array(ranked)["leak"]


class _SeedIndex:
    """Sorted seed hashes for a block of benchmark items, with a prefilter that rejects most non-matches."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        words = TokenizedTexts.normalised(items["text"].combine_chunks())
        item_indices, positions = words.windows(config.min_tile)
        starts = words.bounds[item_indices] + positions
        seeds = RollingHash(words.hashes)(starts, config.min_tile)
        order = np.argsort(seeds)
        self._tiling = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._bounds = words.bounds
        self._lengths = words.counts
        self._seeds = seeds[order]
        self._starts = starts[order].astype(np.int32)
        self._sieve = np.zeros(_PREFILTER_SLOTS_PER_SEED * len(seeds) + 1, bool)
        self._sieve[seeds % len(self._sieve)] = True

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.normalised(texts)
        doc_indices, positions = words.windows(self._tiling.min_tile)
        seeds = RollingHash(words.hashes)(
            words.bounds[doc_indices] + positions, self._tiling.min_tile
        )
        hits = np.flatnonzero(self._sieve[seeds % len(self._sieve)])
        hits = hits[
            self._seeds.take(self._seeds.searchsorted(seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        leaks = [[]] * len(texts)
        for start, count in zip(*find_runs(doc_indices[hits])):
            doc_hits = hits[start : start + count]
            doc_idx = doc_indices[hits[start]]
            leaks[doc_idx] = self._tile(
                words.hashes[slice(*words.bounds[doc_idx : doc_idx + 2])],
                seeds[doc_hits],
                positions[doc_hits],
            )
        return pa.array(leaks, _LEAKS)

    def _tile(
        self, document: np.ndarray, seeds: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        """Tile a document against each candidate item and return the leaks.

        Candidates must reach `min_coverage` on seeds, so a common phrase alone does not trigger tiling.
        """
        min_tile = self._tiling.min_tile
        min_coverage = self._tiling.min_coverage
        order = np.argsort(seeds)
        seeds, positions = seeds[order], positions[order]
        starts = np.sort(self._starts[_find_sorted_indices(seeds, self._seeds)])
        items, inverse = np.unique(
            self._bounds.searchsorted(starts, side="right") - 1, return_inverse=True
        )
        covered_word_counts = np.bincount(
            inverse, np.minimum(np.diff(starts, prepend=-min_tile), min_tile)
        )
        leaks = []
        for item in items[covered_word_counts / self._lengths[items] >= min_coverage]:
            pattern = self._words[slice(*self._bounds[item : item + 2])]
            item_seeds = RollingHash(pattern)(
                np.arange(len(pattern) - min_tile + 1), min_tile
            )
            tiles = _find_tiles_at_seeds(
                pattern,
                document,
                positions[_find_sorted_indices(item_seeds, seeds)],
                min_tile,
            )
            coverage = sum(length for _, _, length in tiles) / len(pattern)
            if coverage >= min_coverage:
                leaks.append((self._item_ids[item], coverage, sorted(tiles)))
        return leaks


def _find_sorted_indices(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return every index of `sorted_values` whose value is in `targets`."""
    targets = np.unique(targets)
    starts = sorted_values.searchsorted(targets)
    group_indices, offsets = expand_group_indices(
        sorted_values.searchsorted(targets, side="right") - starts
    )
    return starts[group_indices] + offsets


def _find_tiles_at_seeds(
    pattern: np.ndarray, document: np.ndarray, seed_starts: np.ndarray, min_tile: int
) -> list[Tile]:
    """Tile only the words covered by the item's seeds, to avoid searching the whole document for each item.

    Every tile lies within those words. Each gap between them is collapsed to a single masked word.
    """
    covered_indices = np.unique(seed_starts[:, None] + np.arange(min_tile))
    excerpt_indices = np.union1d(covered_indices, covered_indices[:-1] + 1)
    tiles = greedy_tiles(
        pattern,
        document[excerpt_indices],
        min_tile,
        np.isin(excerpt_indices, covered_indices),
    )
    return [
        (item_start, int(excerpt_indices[excerpt_start]), length)
        for item_start, excerpt_start, length in tiles
    ]


class _MarkableSequence:
    """A sequence of word hashes with a mask of the positions not yet covered by a tile."""

    def __init__(self, words: np.ndarray, unmarked: np.ndarray) -> None:
        self.words = words
        self.free = unmarked
        self._hash = RollingHash(words)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and Karp-Rabin hash of every run of `length` unmarked words."""
        prefix_sums = counts_to_offsets(self.free)
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, self._hash(starts, length)


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_tile: int, text_mask: np.ndarray
) -> list[Tile]:
    """Tile two sequences of word hashes and return (pattern start, text start, length) tuples.

    Only text positions where `text_mask` is true are considered. Ties between matches of equal length are
    broken by earliest position in the pattern, then by earliest position in the text.
    """
    sequences = _MarkableSequence(
        pattern, np.ones(len(pattern), bool)
    ), _MarkableSequence(text, text_mask.copy())
    tiles = []
    length = min(len(pattern), int(text_mask.sum()))
    while (length := _longest_match_length(*sequences, min_tile, length)) >= min_tile:
        tiles += _mark_matches(*sequences, length)
        length = min(length - 1, int(sequences[0].free.sum()))
    return tiles


def _longest_match_length(
    pattern: _MarkableSequence,
    text: _MarkableSequence,
    min_length: int,
    max_length: int,
) -> int:
    """Binary search for the length of the longest common unmarked run, trying `max_length` first."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if np.isin(pattern.runs(length)[1], text.runs(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _MarkableSequence, text: _MarkableSequence, length: int
) -> list[Tile]:
    """Mark matches of the given length as tiles, skipping any that overlap an earlier tile."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.runs(
        length
    ), text.runs(length)
    tiles = []
    for start, run_hash in zip(pattern_starts.tolist(), pattern_hashes):
        # Existing tiles are at least as long as this match, so checking its endpoints detects any overlap.
        if not (pattern.free[start] and pattern.free[start + length - 1]):
            continue
        candidates = text_starts[text_hashes == run_hash]
        for text_start in candidates[
            text.free[candidates] & text.free[candidates + length - 1]
        ]:
            if np.array_equal(
                pattern.words[start : start + length],
                text.words[text_start : text_start + length],
            ):
                pattern.free[start : start + length] = text.free[
                    text_start : text_start + length
                ] = False
                tiles.append((start, int(text_start), length))
                break
    return tiles

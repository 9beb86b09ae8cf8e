"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each shingle has one unit-rate Poisson process per weight level, seeded by the shingle and the level, and each
point of a process is assigned to a random slot. A bag's signature holds the earliest arrival time per slot over
all levels up to each shingle's count. The probability that two bags match in a slot is then exactly their
weighted Jaccard similarity.

The levels are never enumerated. A range of levels is treated as one process with their summed rate, and is
bisected only while its first arrival is within the time horizon, so a count of a million takes about twenty steps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdgauge.llm.words import (
    GOLDEN_RATIO_64,
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    find_runs,
    mix64,
    expand_group_indices,
)

# The low bits of a random draw select a point's slot. The remaining bits determine its inter-arrival time.
_SLOT_BITS = 20
_POINTS_PER_STEP = 2**17


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles grouped by text, in the parallel arrays `owners` (text index), `shingles` and `counts`."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Build bags of lowercased word shingles. An empty text, or one shorter than a shingle, yields one shingle."""
        tokens = TokenizedTexts.as_written(pc.utf8_lower(texts))
        sizes = np.maximum(tokens.counts - shingle_words + 1, 1)
        bag_indices, positions = expand_group_indices(sizes)
        widths = np.minimum(tokens.counts, shingle_words)[bag_indices]
        shingles = RollingHash(tokens.hashes)(
            tokens.bounds[bag_indices] + positions, widths
        )
        for start, end in pairwise(counts_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        run_starts, counts = find_runs(bag_indices, shingles)
        return cls(bag_indices[run_starts], shingles[run_starts], counts, sizes)

    def digests(self) -> np.ndarray:
        """Return a hash of each bag's contents."""
        digests = np.zeros(len(self.sizes), np.uint64)
        np.add.at(
            digests, self.owners, mix64(self.shingles + self.counts.astype(np.uint64))
        )
        return digests

    def occurrences(self) -> np.ndarray:
        """Hash each (shingle, occurrence index) pair, so that set overlap of the hashes equals bag overlap."""
        shingle_indices, occurrence_indices = expand_group_indices(self.counts)
        return (
            self.shingles[shingle_indices]
            + occurrence_indices.astype(np.uint64) * GOLDEN_RATIO_64
        )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return one signature row of `num_slots` minimum arrival times per bag.

    Points are sampled up to a time horizon that is likely to fill every slot. Bags with empty slots are
    retried with a longer horizon. A signature is independent of the horizon and of the other bags.
    """
    signatures = np.full((len(bags.sizes), num_slots), np.inf)
    horizons = num_slots * (math.log(num_slots) + 2) / bags.sizes
    while (has_empty_slots := np.isinf(signatures).any(axis=1)).any():
        pending = np.flatnonzero(has_empty_slots[bags.owners])
        bag_indices = bags.owners[pending]
        shingle_indices, seeds, times = _find_levels_within_horizon(
            bags.shingles[pending], bags.counts[pending], horizons[bag_indices]
        )
        _update_slot_minima(
            signatures, bag_indices[shingle_indices], seeds, times, horizons
        )
        horizons = horizons * 1.5
    return signatures


def _find_levels_within_horizon(
    shingles: np.ndarray, counts: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle index, seed and first arrival time of each level with an arrival within the horizon.

    The search starts from the ranges (0, 1], (1, 2], (2, 4] and so on. When a range is bisected, a random
    half inherits its first arrival time, and the other half adds an exponential delay to that time.
    """

    def compute_seeds(
        shingle_indices: np.ndarray, lower_bounds: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        return mix64(
            shingles[shingle_indices]
            + (2 * lower_bounds + widths).astype(np.uint64) * GOLDEN_RATIO_64
        )

    shingle_indices, exponents = expand_group_indices(np.frexp(counts - 1)[1] + 1)
    lower_bounds = (1 << exponents) >> 1
    widths = np.maximum(lower_bounds, 1)
    seeds = compute_seeds(shingle_indices, lower_bounds, widths)
    times = _to_exponential(seeds) / widths
    levels = []
    while len(shingle_indices):
        is_active = (times <= horizons[shingle_indices]) & (
            lower_bounds < counts[shingle_indices]
        )
        is_leaf = is_active & (widths == 1)
        parent_indices = np.repeat(np.flatnonzero(is_active & (widths > 1)), 2)
        levels.append((shingle_indices[is_leaf], seeds[is_leaf], times[is_leaf]))
        child_sides = np.arange(len(parent_indices)) % 2
        is_delayed = (seeds[parent_indices] % 2).astype(np.int64) != child_sides
        shingle_indices, widths = (
            shingle_indices[parent_indices],
            widths[parent_indices] // 2,
        )
        lower_bounds = lower_bounds[parent_indices] + child_sides * widths
        seeds = compute_seeds(shingle_indices, lower_bounds, widths)
        times = times[parent_indices] + is_delayed * _to_exponential(seeds) / widths
    shingle_indices, seeds, times = map(np.concatenate, zip(*levels))
    return shingle_indices, seeds, times


def _update_slot_minima(
    signatures: np.ndarray,
    bag_indices: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Simulate each level's Poisson process up to the horizon in batches, updating `signatures` in place."""
    num_slots = signatures.shape[1]
    while len(bag_indices):
        time_limits = horizons[bag_indices]
        num_points = max(
            1,
            min(
                int((time_limits - times).mean()), _POINTS_PER_STEP // len(bag_indices)
            ),
        )
        counters = (
            seeds
            + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        draws = mix64(counters)
        arrivals = np.vstack((times, _to_exponential(draws))).cumsum(axis=0)
        flat_indices = bag_indices * num_slots + (
            (draws % 2**_SLOT_BITS).astype(np.int64) * num_slots >> _SLOT_BITS
        )
        in_horizon = arrivals <= time_limits
        np.minimum.at(
            signatures.reshape(-1),
            flat_indices[in_horizon[:-1]],
            arrivals[:-1][in_horizon[:-1]],
        )
        bag_indices = bag_indices[in_horizon[-1]]
        seeds = counters[-1][in_horizon[-1]]
        times = arrivals[-1][in_horizon[-1]]


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert uniform 64-bit draws to exponentially distributed samples with mean 1."""
    return -np.log(
        ((draws >> np.uint64(_SLOT_BITS)).view(np.int64) + 0.5)
        * 2.0 ** (_SLOT_BITS - 64)
    )

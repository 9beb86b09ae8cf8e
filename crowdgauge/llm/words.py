"""Tokenize batches of texts and hash their tokens and n-grams, using flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(counts)))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of `length` positions, true where covered by a window of size `width` at any of `starts`."""
    opened, closed = (
        np.bincount(np.clip(pos, 0, length), minlength=length + 1)
        for pos in (starts, starts + width)
    )
    return np.cumsum(opened - closed)[:length] > 0


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of token hashes. Hashes any n-gram in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = MULTIPLIERS[1]) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(
            len(hashes) + 1, pow(base, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + width] - self._sums[starts])
            * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    Token i is `data[starts[i]:ends[i]]`. Text j has the tokens from `bounds[j]` to `bounds[j + 1]` (exclusive),
    and its bytes begin at `text_starts[j]` and are followed by one space.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
        return cls._split(texts, _NON_WHITESPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters, marks and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls._split(cleaned, _ALPHANUMERIC)

    @classmethod
    def _split(cls, texts: pa.Array, token_byte_table: bytes) -> TokenizedTexts:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([*encoded, b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(data.translate(token_byte_table), bool), prepend=False
            )
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._hash_eight(self.starts, lengths, salt=lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        tokens, chunk_indices = expand_group_indices((lengths[long_tokens] - 1) // 8)
        tokens = long_tokens[tokens]
        offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            tokens,
            self._hash_eight(
                self.starts[tokens] + offsets, lengths[tokens] - offsets, -offsets
            ),
        )
        return hashes

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first `size` bytes of each token. `size` must be at most eight."""
        return self._hash_eight(
            self.starts,
            np.minimum(self.ends - self.starts, size),
            salt=np.array([size << 32]),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the start position within that text for every n-gram of `width` tokens."""
        return expand_group_indices(np.maximum(self.counts - width + 1, 0))

    def _hash_eight(
        self, starts: np.ndarray, lengths: np.ndarray, salt: np.ndarray
    ) -> np.ndarray:
        strided_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        prefixes = strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        return mix64(prefixes + salt.astype(np.uint64) * GOLDEN_RATIO_64)

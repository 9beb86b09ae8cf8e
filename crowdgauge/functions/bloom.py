"""Sizing and hashing of Bloom filters (Bloom, 1970).

A filter is partitioned into 32,768-bit blocks, and all bits of a key fall in the same block (Putze,
Sanders and Singler, 2007). A filter of any size can therefore be stored as a table with one row per
block and probed with a single equi-join. At this block size, the false-positive rate is practically
that of an unblocked filter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    ceil,
    concat,
    conv,
    expr,
    greatest,
    isnotnull,
    lit,
    log2,
    md5,
    pmod,
    regexp_extract_all,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from crowdgauge.functions.columns import ColumnOrName, as_column

# The size of the bitmaps that Spark's `bitmap_construct_agg` builds.
BLOCK_BITS = 32768

# The defaults give a 3% false-positive rate at one million keys.
DEFAULT_NUM_KEYS = 1_000_000
DEFAULT_NUM_BITS = 7_298_441
DEFAULT_NUM_HASHES = 5
DEFAULT_SEED = 1

SHAPE_COLUMNS = ("num_bits", "num_hashes", "seed")

# Below this size, the false-positive rate varies widely around its expected value.
MIN_BITS = 4096


@dataclass(frozen=True)
class FilterShape:
    """Parameters that determine which bits a key sets. Only filters with the same shape can be merged."""

    num_bits: int = DEFAULT_NUM_BITS
    num_hashes: int = DEFAULT_NUM_HASHES
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.num_bits < 1 or self.num_hashes < 1:
            raise ValueError(
                f"A filter needs at least one bit and one hash, got {self}"
            )

    @classmethod
    def standard(cls, num_keys: int) -> FilterShape:
        """Size a filter for `num_keys` rounded up to whole millions, so its shape rarely changes with the data."""
        return cls(DEFAULT_NUM_BITS * max(1, -(-num_keys // DEFAULT_NUM_KEYS)))

    @classmethod
    def fitted(cls, num_keys: int) -> FilterShape:
        """Return the smallest shape that holds `num_keys` keys at the default false-positive rate."""
        return cls(max(MIN_BITS, -(-DEFAULT_NUM_BITS * num_keys // DEFAULT_NUM_KEYS)))

    @classmethod
    def for_rate(cls, num_keys: int, false_positive_rate: float) -> FilterShape:
        """Return the smallest shape that holds `num_keys` keys at the given false-positive rate."""
        num_bits = math.ceil(
            -num_keys * math.log(false_positive_rate) / math.log(2) ** 2
        )
        return cls(max(MIN_BITS, num_bits), hashes_for_rate(false_positive_rate))

    def columns(self) -> list[Column]:
        return [
            lit(self.num_bits).cast("bigint").alias("num_bits"),
            lit(self.num_hashes).alias("num_hashes"),
            lit(self.seed).cast("int").alias("seed"),
        ]


def optimal_bits(num_keys: ColumnOrName, false_positive_rate: float) -> Column:
    """Return the minimum number of bits for `num_keys` keys at the given false-positive rate."""
    return ceil(-as_column(num_keys) * math.log(false_positive_rate) / math.log(2) ** 2)


def optimal_hashes(num_keys: ColumnOrName, num_bits: ColumnOrName) -> Column:
    """Return the number of hashes that minimizes the false-positive rate."""
    return greatest(
        lit(1),
        F.round(as_column(num_bits) / as_column(num_keys) * math.log(2)).cast("int"),
    )


def hashes_for_rate(false_positive_rate: float) -> int:
    """Return the optimal number of hashes for any filter sized for this false-positive rate."""
    return max(1, round(-math.log2(false_positive_rate)))


def size_class(num_bits: Column) -> Column:
    """Round the size up to a power of two, with headroom to compensate for unevenly filled blocks."""
    return F.pow(lit(2), ceil(log2(greatest(num_bits * 1.02, lit(MIN_BITS - 1))))).cast(
        "bigint"
    )


def key_hash(key: ColumnOrName, seed: ColumnOrName) -> Column:
    """Hash a key, returning null for a null key. Keys are cast to strings, so 7 and "7" have the same hash."""
    return when(isnotnull(key), xxhash64(seed, as_column(key).cast("string")))


def block_number(hash_col: ColumnOrName, num_bits: ColumnOrName) -> Column:
    """Return the key's block index. A partial last block receives keys in proportion to its size."""
    return shiftright(pmod(hash_col, num_bits), BLOCK_BITS.bit_length() - 1)


def bit_positions(hash_col: str, block: str, max_hashes: int) -> list[Column]:
    """Return `_bit_<i>` columns with a key's bit offsets within its block. Requires the shape columns.

    A filter with fewer hashes than `max_hashes` repeats its last position.
    """
    block_size_sql = f"least({BLOCK_BITS}, num_bits - {block} * {BLOCK_BITS})"
    return [
        expr(
            f"int(pmod(xxhash64({hash_col}, least({i}, num_hashes - 1)), {block_size_sql})) AS _bit_{i}"
        )
        for i in range(max_hashes)
    ]


def aggregate_bitmaps(hash_col: str, max_hashes: int) -> Column:
    """Aggregate rows with a non-null hash into an array of bitmaps, one per `bit_positions` column.

    Each word is written in big-endian order, so `bitmap_to_words` does not need to swap bytes.
    """
    bits = [expr(f"nvl2({hash_col}, _bit_{i} ^ 56, NULL)") for i in range(max_hashes)]
    return array(*map(bitmap_construct_agg, bits))


def bitmap_to_words(bitmap: ColumnOrName) -> Column:
    """Convert a block's bitmap to an array of big-endian 64-bit words.

    Spark copies a binary value whenever a row reads it, but reads an array element in place.
    """
    hex_words = regexp_extract_all(F.hex(bitmap), lit(".{16}"), 0)
    return transform(hex_words, lambda word: conv(word, 16, -10).cast("bigint"))


def block_might_contain(words_col: str, max_hashes: int) -> Column:
    """Check whether all `bit_positions` are set in a block's words, short-circuiting on the first unset bit."""
    return expr(block_might_contain_sql(words_col, max_hashes))


def block_might_contain_sql(words_col: str, max_hashes: int) -> str:
    """Return `block_might_contain` as a SQL string, where `words_col` may also be a lambda variable."""
    conditions = [
        f"getbit({words_col}[shiftright(_bit_{i}, 6)], _bit_{i} & 63) = 1"
        for i in range(max_hashes)
    ]
    return " AND ".join([f"{words_col} IS NOT NULL", *conditions])


def portable_position(key: ColumnOrName, hash_index: int, shape: FilterShape) -> Column:
    """Return a bit position in an unblocked filter, reproducible on any system that supports MD5.

    The position is the first 15 hex digits of the MD5 of "<seed>:<hash index>:<key>", modulo the filter size.
    """
    digest = md5(
        concat(lit(f"{shape.seed}:{hash_index}:"), as_column(key).cast("string"))
    )
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint") % shape.num_bits

"""Probe Bloom filters for key membership.

Filters within the broadcast limit are broadcast, which avoids shuffling the input rows. Larger ones are
joined by block. Pass materialized filters, since their size is measured before they are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from crowdgauge.functions import bloom
from crowdgauge.functions.bloom import SHAPE_COLUMNS, FilterShape
from crowdgauge.functions.columns import evaluate_once, coalesce_zero, sum_where
from crowdgauge.operators.bloom_build import get_filter_id_columns
from crowdgauge.operators.joins import (
    get_broadcast_limit,
    lookup_join,
    estimate_row_bytes,
)
from crowdgauge.sources.scratch import materialize


@dataclass(frozen=True)
class FilterBank:
    """A small set of filters with the same shape, pivoted into columns so that one join probes them all."""

    names: Sequence[str]
    shape: FilterShape
    blocks: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, filters: DataFrame, names: Sequence[str]) -> FilterBank:
        """Select the named filters from a table with one ID column. Raises `LookupError` if any is missing."""
        (id_col,) = get_filter_id_columns(filters)
        selected = filters.filter(col(id_col).isin(list(names)))
        filter_stats = (
            selected.groupBy(id_col, *SHAPE_COLUMNS)
            .agg(_size_in_memory(filters))
            .collect()
        )
        if missing := set(names) - {row[id_col] for row in filter_stats}:
            raise LookupError(f"No filter is stored for {sorted(missing)}")
        shapes = {
            FilterShape(row.num_bits, row.num_hashes, row.seed) for row in filter_stats
        }
        if len(shapes) > 1:
            raise ValueError(
                f"Filters that are probed together need one shape, got {shapes}"
            )
        words = selected.select(id_col, *_block_words())
        blocks = words.groupBy("_block").agg(
            *[
                first(when(col(id_col) == name, col("_words")), ignorenulls=True).alias(
                    f"_words_{i}"
                )
                for i, name in enumerate(names)
            ]
        )
        size_bytes = sum(row.size_bytes for row in filter_stats)
        if size_bytes > get_broadcast_limit(filters.sparkSession):
            # Spark splits skewed join partitions only if the other side is not itself an aggregate.
            blocks = materialize(blocks)
        return cls(list(names), shapes.pop(), blocks, size_bytes)

    def tag(
        self,
        df: DataFrame,
        key: str,
        join_blocks: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add a non-null `in_<name>` flag per filter, true for all its members and any false positives.

        Streaming callers pass `join_blocks`, a custom function that left-joins `blocks` on `_block`.
        """
        hashed = _with_hash_and_block(df.select("*", *self.shape.columns()), key).drop(
            *SHAPE_COLUMNS
        )
        joined = (
            join_blocks(hashed)
            if join_blocks
            else lookup_join(hashed, self.blocks, ["_block"], self.size_bytes)
        )
        num_hashes = self.shape.num_hashes
        flags = {
            f"in_{name}": bloom.block_might_contain(f"_words_{i}", num_hashes)
            for i, name in enumerate(self.names)
        }
        with_shape = joined.select("*", *self.shape.columns())
        return _with_bit_positions(with_shape, num_hashes).select(
            *df.columns, evaluate_once(**flags)
        )


def tag(df: DataFrame, key: str, filters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add an `in_<name>` flag for each of the named filters. Every row is kept."""
    return FilterBank.of(filters, names).tag(df, key)


def with_key_positions(df: DataFrame, key: str, max_hashes: int) -> DataFrame:
    """Replace each row's shape columns with its key's `_block` and `_bit_<i>` positions within that block."""
    return _with_bit_positions(_with_hash_and_block(df, key), max_hashes).drop(
        "_hash", *SHAPE_COLUMNS
    )


def keep_members(df: DataFrame, key: str, filters: DataFrame, name: str) -> DataFrame:
    """Return the rows whose key the named filter accepts: all member rows, plus any false positives."""
    return (
        _with_membership_flag(df, key, filters, name)
        .filter("_accepted")
        .drop("_accepted")
    )


def drop_members(df: DataFrame, key: str, filters: DataFrame, name: str) -> DataFrame:
    """Return the rows whose key is null or rejected by the named filter. Member rows are never returned."""
    return (
        _with_membership_flag(df, key, filters, name)
        .filter("NOT _accepted")
        .drop("_accepted")
    )


def probe_matching_filter(df: DataFrame, key: str, filters: DataFrame) -> DataFrame:
    """Test each row against the filter that matches its filter ID columns, adding an `accepted` flag.

    Rows with no matching filter are not accepted.
    """
    id_cols = get_filter_id_columns(filters)
    stats = filters.agg(
        _size_in_memory(filters),
        sum_where(col("block") == 0, estimate_row_bytes(filters.drop("bitmap"))).alias(
            "shape_bytes"
        ),
        expr("coalesce(max(num_hashes), 1) AS max_hashes"),
    ).first()
    shapes = filters.filter("block = 0").select(*id_cols, *SHAPE_COLUMNS)
    hashed = _with_hash_and_block(
        lookup_join(df, shapes, id_cols, stats.shape_bytes), key
    )
    joined = lookup_join(
        hashed,
        filters.select(*id_cols, *_block_words()),
        [*id_cols, "_block"],
        stats.size_bytes,
    )
    is_accepted = evaluate_once(
        accepted=bloom.block_might_contain("_words", stats.max_hashes)
    )
    return _with_bit_positions(joined, stats.max_hashes).select(
        *df.columns, is_accepted
    )


def probe_all_filters(df: DataFrame, key: str, filters: DataFrame) -> DataFrame:
    """Return each row once for every filter that accepts its key, with that filter's ID columns added.

    A key is hashed once per shape and joined only to its own block of each filter. The bits are tested
    within the join, so non-matching key and filter pairs never produce a row. Shapes are broadcast in
    ascending order of size until the broadcast limit is reached, and only the rest require a shuffle.
    """
    shape_stats = (
        filters.groupBy(*SHAPE_COLUMNS).agg(_size_in_memory(filters)).collect()
    )
    sizes = {
        FilterShape(row.num_bits, row.num_hashes, row.seed): row.size_bytes
        for row in shape_stats
    }
    shapes = sorted(sizes, key=sizes.get)
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    num_broadcast = sum(
        total <= broadcast_limit for total in accumulate(map(sizes.get, shapes))
    )

    matches = df.limit(0).unionByName(
        filters.select(get_filter_id_columns(filters)).limit(0),
        allowMissingColumns=True,
    )
    for group in filter(None, (shapes[:num_broadcast], shapes[num_broadcast:])):
        matches = matches.unionByName(
            _probe_by_shape(df, key, filters, group, sum(map(sizes.get, group)))
        )
    return matches


def count_hits(df: DataFrame, key: str, filters: DataFrame) -> DataFrame:
    """Count the rows whose key each filter accepts, as `hits`. Filters with no hits are omitted."""
    return (
        probe_all_filters(df.select(key), key, filters)
        .groupBy(*get_filter_id_columns(filters))
        .agg(count("*").alias("hits"))
    )


def count_hits_over_time(
    df: DataFrame, key: str, history: DataFrame, date_col: str, shape: FilterShape
) -> DataFrame:
    """Count `hits` per filter ID and date for cumulative filters, which only gain bits over time.

    Each key is joined once per filter ID to find the first date that accepts it. A running sum gives the totals.
    """
    id_cols = [name for name in get_filter_id_columns(history) if name != date_col]
    states = sort_array(
        collect_list(struct(col(date_col).alias("since"), "_words"))
    ).alias("_states")
    blocks = materialize(
        history.select(*id_cols, date_col, *_block_words())
        .groupBy(*id_cols, "_block")
        .agg(states)
    )
    size_bytes = history.agg(_size_in_memory(history)).first().size_bytes
    hashed = _with_bit_positions(
        _with_hash_and_block(df.select(key, *shape.columns()), key), shape.num_hashes
    )
    hit_sql = bloom.block_might_contain_sql("state._words", shape.num_hashes)
    first_hits = (
        lookup_join(hashed, blocks, ["_block"], size_bytes, "inner")
        .filter(
            bloom.block_might_contain(
                "element_at(_states, -1)._words", shape.num_hashes
            )
        )
        .select(
            *id_cols,
            expr(
                f"array_min(transform(_states, state -> if({hit_sql}, state.since, NULL)))"
            ),
            lit(1),
        )
    )
    date_spine = history.filter("block = 0").select(
        *id_cols, date_col, lit(0).alias("hits")
    )
    new_hits = (
        date_spine.union(first_hits)
        .groupBy(*id_cols, date_col)
        .agg(F.sum("hits").alias("hits"))
    )
    return new_hits.withColumn(
        "hits", F.sum("hits").over(Window.partitionBy(*id_cols).orderBy(date_col))
    )


def _probe_by_shape(
    df: DataFrame,
    key: str,
    filters: DataFrame,
    shapes: Sequence[FilterShape],
    size_bytes: int,
) -> DataFrame:
    shape_structs = [struct(*shape.columns()) for shape in shapes]
    max_hashes = max(shape.num_hashes for shape in shapes)
    hashed = _with_bit_positions(
        _with_hash_and_block(df.select("*", inline(array(*shape_structs))), key),
        max_hashes,
    )
    id_cols = get_filter_id_columns(filters)
    blocks = filters.filter(struct(*SHAPE_COLUMNS).isin(shape_structs)).select(
        *id_cols, *SHAPE_COLUMNS, *_block_words()
    )
    joined = lookup_join(
        hashed, blocks, [*SHAPE_COLUMNS, "_block"], size_bytes, "inner"
    )
    return joined.filter(bloom.block_might_contain("_words", max_hashes)).select(
        *df.columns, *id_cols
    )


def _size_in_memory(filters: DataFrame) -> Column:
    """Return an aggregate expression that estimates the blocks' `size_bytes` without reading their bitmaps."""
    return coalesce_zero(
        F.sum(estimate_row_bytes(filters.drop("bitmap")) + bloom.BLOCK_BITS // 8)
    ).alias("size_bytes")


def _with_membership_flag(
    df: DataFrame, key: str, filters: DataFrame, name: str
) -> DataFrame:
    return tag(df, key, filters, [name]).toDF(*df.columns, "_accepted")


def _with_hash_and_block(df: DataFrame, key: str) -> DataFrame:
    hashed = df.select("*", evaluate_once(_hash=bloom.key_hash(key, "seed")))
    return hashed.withColumn("_block", bloom.block_number("_hash", "num_bits"))


def _with_bit_positions(hashed: DataFrame, max_hashes: int) -> DataFrame:
    return hashed.select("*", *bloom.bit_positions("_hash", "_block", max_hashes))


def _block_words() -> list[Column]:
    return [
        col("block").alias("_block"),
        bloom.bitmap_to_words("bitmap").alias("_words"),
    ]

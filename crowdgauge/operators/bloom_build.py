"""Build, merge and describe Bloom filters.

A filter table has one row per filter and block: the filter's ID columns, its shape
(`num_bits`, `num_hashes`, `seed`), the `block` number and the block's `bitmap`. Empty blocks are
omitted, except block 0, so that even an empty filter keeps its shape. A newly built table also has the
number of distinct `members` of each block, which merging cannot preserve.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bit_or,
    bitmap_count,
    bitmap_or_agg,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    log1p,
    struct,
    to_json,
)

from crowdgauge.functions import bloom
from crowdgauge.functions.bloom import SHAPE_COLUMNS, FilterShape
from crowdgauge.functions.columns import coalesce_zero
from crowdgauge.functions.segments import Segments, segment_flags
from crowdgauge.operators.joins import (
    lookup_join,
    measure_table_bytes,
    get_shuffle_partitions,
)
from crowdgauge.operators.rules import create_segment_names_df, explode_by_segment
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize


def get_filter_id_columns(filters: DataFrame) -> list[str]:
    """Return the columns that identify a filter in the table."""
    return [
        name
        for name in filters.columns
        if name not in (*SHAPE_COLUMNS, "block", "bitmap", "members")
    ]


def build_filters(
    members: DataFrame,
    key: str,
    names: DataFrame,
    shape: FilterShape,
    *,
    repeats: bool = True,
) -> DataFrame:
    """Build one filter per row of `names` from the non-null keys of the members with that filter ID.

    If keys are already unique within each filter, pass `repeats=False` to skip the deduplication shuffle.
    """
    keys = members.filter(isnotnull(key)).select(*names.columns, key)
    with_shape = (keys.distinct() if repeats else keys).select("*", *shape.columns())
    return _build_block_bitmaps(
        _partition_by_block(with_shape, key, names.select("*", *shape.columns())),
        shape.num_hashes,
    )


def build_segment_filters(
    df: DataFrame,
    key: str,
    segments: Segments,
    shape: FilterShape,
    *,
    repeats: bool = True,
) -> DataFrame:
    """Build one filter per segment from the keys of the rows that match it."""
    segment_names = create_segment_names_df(df.sparkSession, segments)
    return build_filters(
        explode_by_segment(df, segments), key, segment_names, shape, repeats=repeats
    )


def build_filters_as_of(
    members: DataFrame,
    key: str,
    names: DataFrame,
    shape: FilterShape,
    date_col: str,
    dates: Sequence[date],
) -> DataFrame:
    """Build a filter for each filter ID and date directly from the member rows on or before that date."""
    keys = (
        members.filter(isnotnull(key))
        .groupBy(*names.columns, key)
        .agg(F.min(date_col).alias("since"))
    )
    partitioned = _partition_by_block(
        keys.select("*", *shape.columns()), key, names.select("*", *shape.columns())
    )
    per_date = partitioned.select(
        "*", explode(lit(list(dates)).cast("array<date>")).alias(date_col)
    )
    return _build_block_bitmaps(
        per_date.filter(f"since IS NULL OR since <= {date_col}").drop("since"),
        shape.num_hashes,
    )


def build_sized_filters(
    members: DataFrame,
    key: str,
    by: Sequence[str],
    false_positive_rate: float,
    size_classes: bool = False,
) -> DataFrame:
    """Build one filter per group with a non-null key, sized for the group's distinct key count.

    With `size_classes`, sizes are rounded up to a power of two of at least `MIN_BITS`. Any number of
    filters then share a few shapes, and a key's bit positions are computed only once per shape.
    """
    keys = materialize(members.filter(isnotnull(key)).select(*by, key).distinct())
    num_bits = bloom.optimal_bits("count", false_positive_rate)
    num_hashes = bloom.optimal_hashes("count", num_bits)
    if size_classes:
        num_bits = bloom.size_class(num_bits)
        num_hashes = lit(bloom.hashes_for_rate(false_positive_rate))
    shapes = materialize(
        keys.groupBy(*by)
        .count()
        .select(*by, num_bits, num_hashes, lit(bloom.DEFAULT_SEED))
        .toDF(*by, *SHAPE_COLUMNS)
    )
    partitioned = _partition_by_block(
        lookup_join(keys, shapes, by, measure_table_bytes(shapes)), key, shapes
    )
    # Rounding up the size of a tiny filter can raise its optimal hash count by one.
    return _build_block_bitmaps(
        partitioned, bloom.hashes_for_rate(false_positive_rate) + 1
    )


def merge_filters(*tables: DataFrame) -> DataFrame:
    """Merge filters with the same ID using bitwise OR. Fails at execution time if their shapes differ."""
    blocks = reduce(DataFrame.unionByName, [table.drop("members") for table in tables])
    id_cols = get_filter_id_columns(blocks)
    shape = struct(*SHAPE_COLUMNS)
    merged = blocks.groupBy("block", *id_cols).agg(
        F.min(shape).alias("shape"),
        F.max(shape).alias("other_shape"),
        bitmap_or_agg("bitmap").alias("bitmap"),
    )
    return merged.filter(_assert_same_shape("shape", "other_shape")).select(
        *id_cols, "shape.*", "block", "bitmap"
    )


def accumulate_filters(
    filters: DataFrame, date_col: str, dates: Sequence[date]
) -> DataFrame:
    """Cumulatively merge filters up to each of `dates`, grouping by the ID columns other than `date_col`.

    Each block is merged independently, in one pass over its dates.
    """
    id_cols = get_filter_id_columns(filters)
    window = Window.partitionBy(
        "block", *[name for name in id_cols if name != date_col]
    ).orderBy(date_col)
    shape = struct(*SHAPE_COLUMNS)
    merged = filters.withColumns(
        {
            "bitmap": bitmap_or_agg("bitmap").over(window),
            "shape": shape,
            "other_shape": F.first(shape).over(window),
            "next_change": lead(date_col).over(window),
        }
    )
    effective_dates = F.filter(
        lit(list(dates)).cast("array<date>"),
        lambda day: (day >= col(date_col))
        & (isnull("next_change") | (day < col("next_change"))),
    )
    per_date = merged.filter(_assert_same_shape("shape", "other_shape")).withColumn(
        date_col, explode(effective_dates)
    )
    return per_date.select(*id_cols, *SHAPE_COLUMNS, "block", "bitmap")


def compare_filters(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the Hamming distance between the two tables' filters for each filter ID, as `differing_bits`."""
    id_cols = get_filter_id_columns(first)
    blocks = first.select(*id_cols, "block", "bitmap").unionByName(
        second.select(*id_cols, "block", "bitmap")
    )
    hamming_distance = 2 * bitmap_count(bitmap_or_agg("bitmap")) - F.sum(
        bitmap_count("bitmap")
    )
    per_block = blocks.groupBy("block", *id_cols).agg(hamming_distance.alias("bits"))
    return per_block.groupBy(*id_cols).agg(F.sum("bits").alias("differing_bits"))


def describe_filters(filters: DataFrame) -> DataFrame:
    """Return one row per filter with its shape, `set_bits`, `members` if known, and estimates from its fill ratio.

    `approx_members` follows Swamidass and Baldi (2007), and is null for a saturated filter.
    """
    member_aggs = (
        [F.sum("members").alias("members")] if "members" in filters.columns else []
    )
    fill_ratio = col("set_bits") / col("num_bits")
    approx_members = -col("num_bits") / col("num_hashes") * log1p(-fill_ratio)
    return (
        filters.groupBy(*get_filter_id_columns(filters), *SHAPE_COLUMNS)
        .agg(F.sum(bitmap_count("bitmap")).alias("set_bits"), *member_aggs)
        .withColumn("approx_members", F.round(approx_members).cast("bigint"))
        .withColumn("false_positive_rate", F.pow(fill_ratio, "num_hashes"))
    )


def build_portable_words(
    df: DataFrame, key: str, segments: Segments, shape: FilterShape
) -> DataFrame:
    """Build each segment's filter as plain 64-bit words, using the `portable_position` hash scheme.

    Position p is bit p mod 64 of word p div 64. All-zero words are omitted, except word 0.
    """
    positions = array(
        *[
            bloom.portable_position(key, hash_idx, shape)
            for hash_idx in range(shape.num_hashes)
        ]
    )
    hashed = (
        df.filter(isnotnull(key))
        .select(key, *segment_flags(segments))
        .filter(" OR ".join(f"in_{name}" for name in segments))
        .withColumn("position", explode(positions))
    )
    bits = explode_by_segment(
        hashed, {name: f"in_{name}" for name in segments}
    ).selectExpr(
        "segment",
        "position div 64 AS word_idx",
        "shiftleft(1L, int(position % 64)) AS word",
    )
    first_words = constant_table(
        df.sparkSession, [(name, 0, 0) for name in segments], bits.schema
    )
    words = (
        bits.union(first_words)
        .groupBy("segment", "word_idx")
        .agg(bit_or("word").alias("word"))
    )
    return words.select("*", *shape.columns(), lit("md5").alias("hash_name"))


def _partition_by_block(keys: DataFrame, key: str, shapes: DataFrame) -> DataFrame:
    """Hash distinct keys, given with their filter's ID and shape, and repartition them by block and filter ID.

    Building bitmaps first would instead shuffle every task's own copy of a large filter. Each
    filter also gets a placeholder row with a null `hash`, so that its block 0 always exists.
    """
    hashed = keys.withColumn("hash", bloom.key_hash(key, "seed")).drop(key)
    return (
        hashed.unionByName(shapes, allowMissingColumns=True)
        .withColumn("block", coalesce_zero(bloom.block_number("hash", "num_bits")))
        .repartition(
            get_shuffle_partitions(keys.sparkSession),
            "block",
            *get_filter_id_columns(shapes),
        )
    )


def _build_block_bitmaps(partitioned: DataFrame, max_hashes: int) -> DataFrame:
    """Aggregate key hashes that are already partitioned by block into a filter table, without a shuffle."""
    filter_cols = [*get_filter_id_columns(partitioned.drop("hash")), *SHAPE_COLUMNS]
    return (
        partitioned.select("*", *bloom.bit_positions("hash", "block", max_hashes))
        .groupBy("block", *filter_cols)
        .agg(
            bloom.aggregate_bitmaps("hash", max_hashes).alias("bitmaps"),
            count("hash").alias("members"),
        )
        .withColumn("bitmap", explode("bitmaps"))
        .groupBy(*filter_cols, "block", "members")
        .agg(bitmap_or_agg("bitmap").alias("bitmap"))
    )


def _assert_same_shape(shape: str, other: str) -> Column:
    """Return an expression that is true if the shapes match, and otherwise raises an error showing both."""
    message = concat_ws(
        " ",
        lit("Cannot merge filters of different shapes:"),
        to_json(shape),
        to_json(other),
    )
    return isnull(assert_true(col(shape) == col(other), message))

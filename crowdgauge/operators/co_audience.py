"""Compute exact audience overlap counts without generating a row per user and item pair.

Items (sites, segments or assets) are assigned numbered slots, and each user's items are packed into a bitmask
of a few words. For every item, summing each bit position over its users' words counts a whole word of
co-occurring items at once. The sums are aggregated map-side, so only partial totals are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, isnotnull, row_number

from crowdgauge.operators.joins import get_shuffle_partitions
from crowdgauge.sources.scratch import materialize

WORD_BITS = 32


def assign_item_slots(items: DataFrame, *order_by: Column) -> DataFrame:
    """Assign slots 0 to n - 1 in the given order, so that bitmasks use as few words as possible.

    Runs in a single task, which is acceptable because the catalogue does not grow with traffic.
    """
    slot = row_number().over(Window.orderBy(*order_by, *items.columns)) - 1
    return materialize(items.withColumn("slot", slot.cast("bigint")))


def slot_bits(slot: str) -> list[Column]:
    """Return the `word` and `bits` columns of a bitmask with only this slot set."""
    return [
        expr(f"{slot} div {WORD_BITS} AS word"),
        expr(f"shiftleft(1L, int({slot} % {WORD_BITS})) AS bits"),
    ]


def pack_memberships(
    memberships: DataFrame, catalogue: DataFrame, item_col: str
) -> DataFrame:
    """Pack (`user_id`, item) rows, which may have duplicates, into distinct (`user_id`, `word`, `bits`) rows."""
    return (
        memberships.filter("user_id IS NOT NULL")
        .join(catalogue.select(item_col, *slot_bits("slot")), item_col)
        .groupBy("user_id", "word")
        .agg(bit_or("bits").alias("bits"))
    )


def explode_bits(packed: DataFrame) -> DataFrame:
    """Explode each row into one row per set `bit` in `bits`, with the corresponding `slot`."""
    return (
        packed.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit")
        .filter("getbit(bits, bit) = 1")
        .selectExpr("*", f"word * {WORD_BITS} + bit AS slot")
    )


def count_users_per_slot(packed: DataFrame, by: str) -> DataFrame:
    """Count the packed rows that have each `slot` set, grouped by `by`, as `shared_users`."""
    sums_sql = ", ".join(
        f"sum(shiftright(bits, {bit}) & 1)" for bit in range(WORD_BITS)
    )
    return (
        packed.groupBy(by, "word")
        .agg(expr(f"array({sums_sql}) AS counts"))
        .selectExpr(by, "word", "posexplode(counts) AS (bit, shared_users)")
        .filter("shared_users > 0")
        .selectExpr(by, f"word * {WORD_BITS} + bit AS slot", "shared_users")
    )


def count_shared_users(packed: DataFrame) -> DataFrame:
    """Count `shared_users` for each overlapping (`slot_a`, `slot_b`) pair, including both orders and the diagonal.

    Each user's words are collected into one row, whose size is bounded by the catalogue regardless of user activity.
    The matrix is symmetric, so only the lower triangle is computed.
    """
    # Use a fixed partition count, since this stage needs far more compute than its shuffle size suggests.
    user_bitmasks = (
        packed.repartition(get_shuffle_partitions(packed.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(word, bits))) AS words"))
    )
    exploded_words = user_bitmasks.selectExpr(
        "words", "posexplode(words) AS (position, own)"
    )
    items = explode_bits(
        exploded_words.selectExpr("own.*", "slice(words, 1, position + 1) AS partners")
    )
    lower_triangle = count_users_per_slot(
        items.selectExpr("slot AS own_slot", "inline(partners)"), "own_slot"
    ).filter("slot <= own_slot")
    both_orders = (
        "stack(2, own_slot, slot, nullif(slot, own_slot), own_slot) AS (slot_a, slot_b)"
    )
    return lower_triangle.selectExpr(both_orders, "shared_users").filter(
        "slot_a IS NOT NULL"
    )


def enrich_pairs(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the catalogue's columns to both slots of each pair, with the suffixes `_a` and `_b`."""
    return pairs.join(suffix_columns(catalogue, "a"), "slot_a").join(
        suffix_columns(catalogue, "b"), "slot_b"
    )


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])


def overlap_matrix(memberships: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per ordered pair of items with a shared user, including self-pairs, with the columns
    `<item>_a`, `<item>_b`, `users_a`, `users_b` and `shared_users`.

    `items` must have a single item column. `memberships` must have that column and `user_id`.
    """
    (item_col,) = items.columns
    catalogue = assign_item_slots(items.distinct())
    pairs = enrich_pairs(
        count_shared_users(pack_memberships(memberships, catalogue, item_col)),
        catalogue,
    )
    # An item's largest overlap is with itself, so the maximum is its total user count.
    user_counts = [
        F.max("shared_users").over(Window.partitionBy(f"slot_{x}")).alias(f"users_{x}")
        for x in "ab"
    ]
    return pairs.select(f"{item_col}_a", f"{item_col}_b", *user_counts, "shared_users")


def compute_affinities(
    groups: DataFrame, memberships: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the affinity between user groups, such as audience lists, and items, such as sites.

    `groups` has `user_id` and one group ID column. For each group and item with a shared user, returns
    `group_users` (the group's users who have any item), `item_users`, `shared_users`, and the
    `affinity`: the group's share of the item's users divided by its share of all users.
    """
    (item_col,), (group_col,) = items.columns, set(groups.columns) - {"user_id"}
    catalogue = assign_item_slots(items.distinct())
    packed = materialize(pack_memberships(memberships, catalogue, item_col))

    # Word -1 holds a sentinel item that every user has, and the null group contains all users. This lets
    # the same aggregation also produce the per-group, per-item and grand totals.
    sentinel_item = (
        packed.select("user_id")
        .distinct()
        .selectExpr("user_id", "-1L AS word", "1L AS bits")
    )
    words = packed.unionByName(sentinel_item)
    group_words = (
        groups.dropna()
        .distinct()
        .join(words, "user_id")
        .unionByName(words, allowMissingColumns=True)
    )
    counts = count_users_per_slot(group_words, group_col).withColumn(
        "group_users", F.max("shared_users").over(Window.partitionBy(group_col))
    )
    item_window = Window.partitionBy("slot")
    counts = counts.withColumns(
        {
            "item_users": F.max("shared_users").over(item_window),
            "all_users": F.max("group_users").over(item_window),
        }
    )
    return (
        counts.filter(isnotnull(group_col))
        .join(catalogue, "slot")
        .selectExpr(
            group_col,
            item_col,
            "group_users",
            "item_users",
            "shared_users",
            "(shared_users / item_users) / (group_users / all_users) AS affinity",
        )
    )

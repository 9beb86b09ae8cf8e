"""Exact audience similarity between many items, such as the assets of a catalogue.

A crawler or a shared id views nearly every item, which alone would generate nearly every possible item pair.
The hub users with the most items are therefore excluded from pair counting. Each item stores its hubs in a
bitmask instead, and shared hubs are added back from the masks, so the counts remain exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    when,
)

from crowdgauge.operators.co_audience import (
    count_shared_users,
    enrich_pairs,
    assign_item_slots,
    pack_memberships,
    suffix_columns,
)
from crowdgauge.operators.components import connected_components
from crowdgauge.operators.overlap import jaccard
from crowdgauge.operators.uniques import get_top_n_per_group
from crowdgauge.sources.scratch import materialize

# These affect performance only, not results. Users below HUB_MIN_ITEMS are cheap enough to count normally.
MAX_HUBS = 8
HUB_MIN_ITEMS = 256


def deduplicate_memberships(memberships: DataFrame, item_col: str) -> DataFrame:
    """Materialize the distinct, non-null (`user_id`, item) pairs."""
    return materialize(memberships.select("user_id", item_col).dropna().distinct())


def find_most_similar_items(
    memberships: DataFrame,
    item_col: str,
    limit: int,
    hub_min_items: int = HUB_MIN_ITEMS,
) -> DataFrame:
    """Return each item's top `limit` other items by Jaccard similarity, breaking ties by ascending id.

    Among candidates with the same hub mask, those that share only hubs with an item rank by audience size. Only
    the smallest few per mask can reach the top `limit` through hubs alone, so those are scored directly.
    """
    audiences = deduplicate_memberships(memberships, item_col)
    hubs = _find_hub_users(audiences, MAX_HUBS, hub_min_items)
    item_index = _build_item_index(audiences, item_col, hubs)

    def get_top_pairs(pairs: DataFrame) -> DataFrame:
        scored = pairs.filter("slot_a != slot_b").select(
            f"{item_col}_a", f"{item_col}_b", "shared_users", jaccard()
        )
        return get_top_n_per_group(
            scored, [f"{item_col}_a"], [desc("jaccard"), f"{item_col}_b"], limit
        )

    top_pairs = get_top_pairs(
        _find_non_hub_pairs(audiences, item_index, item_col, hubs)
    )
    if hubs:
        smallest = get_top_n_per_group(
            item_index, ["hubs"], ["users", item_col], limit + 1
        ).drop("place")
        # Deduplicate with max: if a pair is in both results, the non-hub row has the full count.
        grouped = top_pairs.union(
            get_top_pairs(_find_hub_pairs(item_index, smallest))
        ).groupBy(f"{item_col}_a", f"{item_col}_b")
        merged = grouped.agg(
            F.max("shared_users").alias("shared_users"),
            F.max("jaccard").alias("jaccard"),
        )
        top_pairs = get_top_n_per_group(
            merged, [f"{item_col}_a"], [desc("jaccard"), f"{item_col}_b"], limit
        )
    return top_pairs.selectExpr(
        f"{item_col}_a AS {item_col}",
        "place",
        f"{item_col}_b AS other_{item_col}",
        "shared_users",
        "jaccard",
    )


def cluster_by_overlap(
    memberships: DataFrame,
    item_col: str,
    min_shared: int,
    min_jaccard: Fraction,
    hub_min_items: int = HUB_MIN_ITEMS,
) -> DataFrame:
    """Cluster items into connected components, with an edge for each pair that meets both overlap thresholds.

    Each item gets its `cluster_id` (the cluster's smallest item id), `cluster_items` and `cluster_users`.
    """
    audiences = deduplicate_memberships(memberships, item_col)
    # Keep the hub count below `min_shared` so that every edge needs at least one non-hub user.
    hubs = _find_hub_users(audiences, min(MAX_HUBS, min_shared - 1), hub_min_items)
    item_index = _build_item_index(audiences, item_col, hubs)
    pairs = _find_non_hub_pairs(
        audiences, item_index.filter(col("users") >= min_shared), item_col, hubs
    )
    shared_users = col("shared_users")
    union_users = expr("users_a + users_b - shared_users")
    edges = pairs.filter("slot_a < slot_b").filter(
        (shared_users >= min_shared)
        & (
            shared_users * min_jaccard.denominator
            >= union_users * min_jaccard.numerator
        )
    )

    roots = connected_components(edges.select(f"{item_col}_a", f"{item_col}_b")).toDF(
        item_col, "root"
    )
    cluster_id = coalesce("root", item_col).alias("cluster_id")
    items = item_index.join(roots, item_col, "left").select(item_col, cluster_id)
    sizes = items.groupBy("cluster_id").agg(count("*").alias("cluster_items"))
    reach = (
        audiences.join(roots, item_col, "left")
        .groupBy(cluster_id)
        .agg(count_distinct("user_id").alias("cluster_users"))
    )
    enriched = items.join(sizes, "cluster_id").join(reach, "cluster_id")
    return enriched.select(item_col, "cluster_id", "cluster_items", "cluster_users")


def _find_hub_users(audiences: DataFrame, limit: int, min_items: int) -> list[int]:
    candidates = audiences.groupBy("user_id").count().filter(col("count") >= min_items)
    return [
        row.user_id
        for row in candidates.orderBy(desc("count"), "user_id").limit(limit).collect()
    ]


def _build_item_index(
    audiences: DataFrame, item_col: str, hubs: list[int]
) -> DataFrame:
    """Return each item's `users`, `hubs` and `slot`. Popular items come first so user bitmaps need fewer words."""
    hub_bit = sum(
        (
            when(col("user_id") == hub, 1 << i).otherwise(0)
            for i, hub in enumerate(hubs)
        ),
        lit(0),
    )
    items = audiences.groupBy(item_col).agg(
        count("*").alias("users"), bit_or(hub_bit).alias("hubs")
    )
    return assign_item_slots(items, desc("users"))


def _find_non_hub_pairs(
    audiences: DataFrame, item_index: DataFrame, item_col: str, hubs: list[int]
) -> DataFrame:
    """Return the pairs that share at least one non-hub user. `shared_users` also includes shared hubs."""
    pair_counts = count_shared_users(
        pack_memberships(
            audiences.filter(~col("user_id").isin(hubs)), item_index, item_col
        )
    )
    return enrich_pairs(pair_counts, item_index).withColumn(
        "shared_users", expr("shared_users + bit_count(hubs_a & hubs_b)")
    )


def _find_hub_pairs(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the item-candidate pairs that share a hub. `shared_users` counts hubs only."""

    def explode_hubs(df: DataFrame, suffix: str) -> DataFrame:
        hub_bit = explode(lit([1 << i for i in range(MAX_HUBS)]))
        return (
            suffix_columns(df, suffix)
            .withColumn("hub", hub_bit)
            .filter(f"hubs_{suffix} & hub != 0")
        )

    joined = explode_hubs(items, "a").join(explode_hubs(candidates, "b"), "hub")
    distinct_pairs = joined.filter("hubs_a & hubs_b & (hub - 1) = 0")
    return distinct_pairs.withColumn(
        "shared_users", expr("bigint(bit_count(hubs_a & hubs_b))")
    )

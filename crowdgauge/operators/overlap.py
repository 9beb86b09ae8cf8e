"""Segment overlap and the exclusive reach of each part of a network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_union_agg,
    inline,
    struct,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.segments import Segments
from crowdgauge.operators.co_audience import count_shared_users, enrich_pairs
from crowdgauge.operators.report import ReportSpec
from crowdgauge.operators.rules import RuleSet, sketch_segments
from crowdgauge.sources.scratch import materialize


def segment_pairs(segments: DataFrame) -> DataFrame:
    """Build the segment pairs of an overlap report from one summary row per `segment`.

    Each pair appears once. Columns of the segment that sorts first by name are suffixed `_a`, the other's `_b`.
    """
    preceding_window = Window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cols_a, cols_b = (
        [col(name).alias(f"{name}_{suffix}") for name in segments.columns]
        for suffix in "ab"
    )
    with_preceding = segments.withColumn(
        "_earlier", collect_list(struct(*cols_a)).over(preceding_window)
    )
    return with_preceding.select(inline("_earlier"), *cols_b)


def estimated_segment_overlap(views: DataFrame, rules: DataFrame) -> DataFrame:
    """Estimate the users in each segment, their union and their intersection for every pair of rules."""
    pairs = segment_pairs(sketch_segments(views, rules).select("segment", "sketch"))
    return pairs.select(
        "segment_a",
        "segment_b",
        sketches.estimate("sketch_a").alias("approx_a"),
        sketches.estimate("sketch_b").alias("approx_b"),
        sketches.estimate(sketches.union("sketch_a", "sketch_b")).alias("approx_union"),
        sketches.estimate_overlap("sketch_a", "sketch_b").alias("approx_overlap"),
    )


def exact_segment_overlap(views: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute exact segment sizes, shared users and Jaccard similarity for every pair of rules."""
    rule_set = RuleSet(rules)
    overlap_matrix = materialize(
        enrich_pairs(count_shared_users(rule_set.users(views)), rule_set.catalogue)
    )
    diagonal = overlap_matrix.filter("segment_a = segment_b").selectExpr(
        "segment_a AS segment", "shared_users AS users"
    )
    segment_sizes = rule_set.catalogue.select("segment").join(
        diagonal, "segment", "left"
    )
    pairs = (
        segment_pairs(segment_sizes)
        .join(overlap_matrix, ["segment_a", "segment_b"], "left")
        .fillna(0)
    )
    return pairs.select(
        "segment_a", "segment_b", "users_a", "users_b", "shared_users", jaccard()
    )


def jaccard() -> Column:
    """Return the Jaccard similarity from `shared_users`, `users_a` and `users_b`, or null if the union is empty."""
    return expr("try_divide(shared_users, users_a + users_b - shared_users) AS jaccard")


def overlap_with_lifetime(
    views: DataFrame, segments: Segments, period_col: str
) -> DataFrame:
    """Estimate the overlap between each period's users and the segments' lifetime members.

    `approx_active` estimates the period's users, `approx_overlap` those who have also matched every segment
    at some point, and `approx_union` the users in the period or in any segment.
    """
    spec = ReportSpec(segments)
    by_period = (
        views.filter("user_id IS NOT NULL")
        .select(period_col, "user_id", *spec.flags())
        .groupBy(period_col)
    )
    lifetime_sketches = {
        f"lifetime_{name}": hll_union_agg(f"sketch_{name}").over(Window.partitionBy())
        for name in segments
    }
    return (
        by_period.agg(*spec.sketches())
        .withColumns(lifetime_sketches)
        .select(
            period_col,
            sketches.estimate("sketch_all").alias("approx_active"),
            sketches.estimate(sketches.union("sketch_all", *lifetime_sketches)).alias(
                "approx_union"
            ),
            sketches.estimate_overlap("sketch_all", *lifetime_sketches).alias(
                "approx_overlap"
            ),
        )
    )


def exclusive_reach(memberships: DataFrame, item_col: str) -> DataFrame:
    """Count each item's `users`, its `exclusive_users` (who have no other item) and the total `reach_without` it."""
    user_window = Window.partitionBy("user_id")
    user_items = (
        memberships.select("user_id", item_col)
        .dropna()
        .distinct()
        .withColumns(
            {
                "lowest": F.min(item_col).over(user_window),
                "items": count("*").over(user_window),
            }
        )
    )
    counts = user_items.groupBy(item_col).agg(
        count("*").alias("users"),
        count_if(col("items") == 1).alias("exclusive_users"),
        count_if(col(item_col) == col("lowest")).alias("counted_here"),
    )
    total_reach = F.sum("counted_here").over(Window.partitionBy())
    return counts.select(
        item_col,
        "users",
        "exclusive_users",
        (total_reach - col("exclusive_users")).alias("reach_without"),
    )

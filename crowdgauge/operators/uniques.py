"""Audience breakdowns by demographics, location, frequency and sketch size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    hll_union_agg,
    inline,
    length,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.segments import (
    ALL_USERS_SEGMENT,
    Segments,
    holds,
    unpivot_segments,
)
from crowdgauge.operators.rules import count_segments
from crowdgauge.sources.constants import constant_table


def compute_member_spans(
    views: DataFrame, segments: Segments, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `first_seen` and `last_seen` timestamps of matching views per group, segment and member."""
    agg_exprs = []
    for name, rule in segments.items():
        matched_at = when(holds(rule), col("received_at"))
        agg_exprs += [
            F.min(matched_at).alias(f"first_{name}"),
            F.max(matched_at).alias(f"last_{name}"),
        ]
    per_user = (
        views.filter("user_id IS NOT NULL").groupBy(*by, "user_id").agg(*agg_exprs)
    )
    unpivoted = unpivot_segments(
        segments, first_seen="first_{}".format, last_seen="last_{}".format
    )
    return per_user.select(*by, "user_id", unpivoted).filter("first_seen IS NOT NULL")


def build_user_cube(
    views: DataFrame, codes: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count exact `views` and `users` per combination of attribute codes, deduplicating users in subtotals.

    Values outside an attribute's codes are labelled "other", and subtotals are labelled "all".
    """
    normalized = views.withColumns(
        {
            name: when(col(name).isin(*allowed), col(name)).otherwise("other")
            for name, allowed in codes.items()
        }
    )
    combinations = list(
        product(*[(*allowed, "other", None) for allowed in codes.values()])
    )
    schema = ", ".join(["segment int", *[f"{name} string" for name in codes]])
    cells = constant_table(
        views.sparkSession,
        [(cell_id, *cell) for cell_id, cell in enumerate(combinations)],
        schema,
    )
    counts = (
        count_segments(normalized, cells, by)
        .filter("views > 0")
        .join(cells.fillna(ALL_USERS_SEGMENT), "segment")
    )
    return counts.select(*by, *codes, "views", "users")


def build_sketch_rollup(
    views: DataFrame, levels: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Roll up leaf-level sketches into `views` and `approx_users` at every level of a hierarchy.

    `levels` lists the columns from coarsest to finest. `grains` labels the grand total and then each level.
    """
    leaves = views.groupBy(*levels).agg(
        count("*").alias("views"), sketches.sketch("user_id").alias("sketch")
    )
    depth = len(levels) - bit_count(grouping_id())
    rolled_up = leaves.rollup(*levels).agg(
        get(lit(list(grains)), depth).alias("grain"),
        F.sum("views").alias("views"),
        sketches.estimate(hll_union_agg("sketch")).alias("approx_users"),
    )
    return rolled_up.select("grain", *levels, "views", "approx_users")


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's top `limit` rows, ranked in `place`. Spark limits each partition before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def compute_frequency_distribution(views: DataFrame, segments: Segments) -> DataFrame:
    """Count the users with exactly and with at least `frequency` views in each segment.

    N views yield fewer than sqrt(2N) distinct frequencies, which bounds the final window's partition size.
    """
    per_user = (
        views.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[
                count_if(holds(rule)).alias(f"views_{name}")
                for name, rule in segments.items()
            ]
        )
    )
    histogram = (
        per_user.select(unpivot_segments(segments, frequency="views_{}".format))
        .filter("frequency > 0")
        .groupBy("segment", "frequency")
        .agg(count("*").alias("users"))
    )
    descending_window = Window.partitionBy("segment").orderBy(desc("frequency"))
    return histogram.withColumn(
        "users_at_least", F.sum("users").over(descending_window)
    )


def find_heavy_users(
    views: DataFrame, min_share: float = 0.001, mergers: int = 256
) -> DataFrame:
    """Find heavy hitters (users with at least `min_share` of the views) using fixed-size frequent-item sketches.

    `approx_views` never underestimates, and overestimates by less than half of that share, so no heavy hitter is
    missed and no user below half the share is reported (Misra and Gries, 1982). Per-task sketches are first
    merged in `mergers` groups, so that no single task has to merge all of them.
    """
    # The error of a sketch that tracks t items is at most 2.7 / t of its input count.
    max_items_tracked = math.ceil(8 / min_share)
    partial_sketches = (
        views.filter("user_id IS NOT NULL")
        .select("user_id", (spark_partition_id() % mergers).alias("merger"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS sketch"),
            count("*").alias("views"),
        )
    )
    # Group by a constant because a global aggregate would also be evaluated on empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("views").alias("total_views"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (user_id, approx_views)",
        "total_views",
    )
    return candidates.filter(col("approx_views") / col("total_views") >= min_share)


def measure_sketch_accuracy(
    views: DataFrame, segments: Segments, precisions: Sequence[int]
) -> DataFrame:
    """Return the exact count, estimate, relative error and sketch size per segment and precision."""
    per_user = (
        views.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[
                bool_or(holds(rule)).alias(f"in_{name}")
                for name, rule in segments.items()
            ]
        )
    )
    aggregated = per_user.agg(
        *[count_if(f"in_{name}").alias(f"users_{name}") for name in segments],
        *[
            array(
                *[sketches.sketch("user_id", f"in_{name}", bits) for bits in precisions]
            ).alias(f"sketches_{name}")
            for name in segments
        ],
    )
    per_precision = aggregated.select(
        unpivot_segments(
            segments, exact_users="users_{}".format, sketches="sketches_{}".format
        )
    ).select(
        "segment",
        "exact_users",
        inline(arrays_zip(lit(list(precisions)), "sketches")).alias(
            "precision_bits", "sketch"
        ),
    )
    estimate = sketches.estimate("sketch")
    return per_precision.select(
        "segment",
        "precision_bits",
        "exact_users",
        estimate.alias("approx_users"),
        try_divide(estimate - col("exact_users"), "exact_users").alias(
            "relative_error"
        ),
        length("sketch").cast("bigint").alias("sketch_bytes"),
    )

"""Tables of mergeable user sketches for answering audience queries without rescanning the views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    hll_union_agg,
    least,
    lit,
    size,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.periods import month_start, week_start
from crowdgauge.functions.segments import Segments, unpivot_segments
from crowdgauge.operators.report import ReportSpec


def build_segment_sketches(
    views: DataFrame, segments: Segments, by: Sequence[str] = ()
) -> DataFrame:
    """Return `views` and a `sketch` per group and non-empty segment, including the all-users segment."""
    spec = ReportSpec(segments)
    wide_df = (
        views.select(*by, "user_id", *spec.flags())
        .groupBy(*by)
        .agg(
            *[count_if(f"in_{name}").alias(f"views_{name}") for name in spec.names],
            *spec.sketches(),
        )
    )
    unpivoted = unpivot_segments(
        spec.names, views="views_{}".format, sketch="sketch_{}".format
    )
    return wide_df.select(*by, unpivoted).filter("views > 0")


def roll_up_daily_sketches(
    daily_sketches: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's daily sketches into weekly, monthly and lifetime sketches.

    Duplicate rows for a `day` affect neither the sketch nor `days_merged`.
    """
    period_starts = create_map(
        lit("week"),
        week_start("day"),
        lit("month"),
        month_start("day"),
        lit("lifetime"),
        lit(None),
    )
    return (
        daily_sketches.select(
            *by, "day", "sketch", explode(period_starts).alias("grain", "start")
        )
        .groupBy(*by, "grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            size(collect_set("day")).cast("bigint").alias("days_merged"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .drop("start")
    )


def build_viewing_day_sketches(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `views`, `late_views`, `sketch`, `first_received` and `last_received` per group and event date.

    The event date comes from the device timestamp, falling back to the arrival time if it is null or after arrival.
    """
    event_date = least("viewed_at", "received_at").cast("date")
    return views.groupBy(*by, event_date.alias("day")).agg(
        count("*").alias("views"),
        count_if(col("received_at").cast("date") > event_date).alias("late_views"),
        sketches.sketch("user_id").alias("sketch"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def with_estimates(sketch_df: DataFrame) -> DataFrame:
    """Replace the `sketch` column with its cardinality estimate, `approx_users`."""
    return sketch_df.withColumn("approx_users", sketches.estimate("sketch")).drop(
        "sketch"
    )

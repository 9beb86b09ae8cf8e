"""Unique user counts and breakdowns over the page view archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc

from crowdgauge.functions import sketches
from crowdgauge.functions.periods import month_start, week_start
from crowdgauge.functions.segments import (
    AGE_BANDS,
    DEFAULT_SEGMENTS,
    GENDERS,
    with_all_users_segment,
)
from crowdgauge.operators import rules, uniques
from crowdgauge.operators.sketch_store import with_estimates
from crowdgauge.sources.tables import read_table


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all archived records, including duplicates, and those with a non-null user ID."""
    return read_table(spark, data_dir, "page_views").agg(
        count("*").alias("records"), count("user_id").alias("records_with_user")
    )


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived views per user."""
    views = read_table(spark, data_dir, "page_views").filter("user_id IS NOT NULL")
    return views.groupBy("user_id").agg(count("*").alias("views"))


def approx_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total number of unique users with a single sketch."""
    views = read_table(spark, data_dir, "page_views")
    return with_estimates(views.agg(sketches.sketch("user_id").alias("sketch")))


def exact_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of unique users."""
    return read_table(spark, data_dir, "page_views").agg(
        count_distinct("user_id").alias("users")
    )


def approx_uniques_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and estimate unique users for each defined segment, using fixed memory per segment."""
    views = read_table(spark, data_dir, "page_views")
    segment_rules = read_table(spark, data_dir, "segment_rules")
    return with_estimates(rules.sketch_segments(views, segment_rules))


def exact_uniques_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, exact unique users and share of the total audience for each defined segment."""
    return rules.compute_segment_shares(
        read_table(spark, data_dir, "page_views"),
        read_table(spark, data_dir, "segment_rules"),
    )


def top_assets_by_uniques(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top assets by unique users for each defined segment and week."""
    views = read_table(spark, data_dir, "page_views").dropna(
        subset=["asset_id", "user_id"]
    )
    weekly_views = views.withColumn("week_start", week_start("received_at"))
    counts = rules.count_segments(
        weekly_views,
        read_table(spark, data_dir, "segment_rules"),
        ["week_start", "asset_id"],
    )
    top_assets = uniques.get_top_n_per_group(
        counts, ["segment", "week_start"], [desc("users"), "asset_id"], limit
    )
    return top_assets.select(
        "segment", "week_start", "place", "asset_id", "users", "views"
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly unique users by age band and gender, with deduplicated subtotals."""
    views = read_table(spark, data_dir, "page_views").withColumn(
        "month_start", month_start("received_at")
    )
    return uniques.build_user_cube(
        views, {"age_band": AGE_BANDS, "gender": GENDERS}, by=["month_start"]
    )


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique users at section, site and network level. Summing the lower levels would overcount."""
    views = read_table(spark, data_dir, "page_views").join(
        read_table(spark, data_dir, "assets"), "asset_id", "left"
    )
    return uniques.build_sketch_rollup(
        views, ["site", "site_section"], ["network", "site", "section"]
    )


def reach_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users with exactly N views and with at least N views, per segment."""
    return uniques.compute_frequency_distribution(
        read_table(spark, data_dir, "page_views"),
        with_all_users_segment(DEFAULT_SEGMENTS),
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters by share of views, such as crawlers and shared IDs, without a counter per user."""
    return uniques.find_heavy_users(
        read_table(spark, data_dir, "page_views"), min_share
    )


def sketch_accuracy_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimates with exact counts at several sketch sizes to help choose a precision."""
    views = read_table(spark, data_dir, "page_views")
    return uniques.measure_sketch_accuracy(
        views, with_all_users_segment(DEFAULT_SEGMENTS), precisions=(8, 10, 12, 14, 16)
    )

"""Audience trend jobs: cumulative reach, rolling active users, churn and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import trends
from crowdgauge.sources.tables import read_site_views, read_table


def running_approx_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's cumulative unique users by day (its reach curve), overall and per segment."""
    return trends.estimate_cumulative_users(
        read_site_views(spark, data_dir), DEFAULT_SEGMENTS, by=["site"]
    )


def running_exact_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new, returning and cumulative users for each defined segment."""
    views = read_table(spark, data_dir, "page_views")
    rules = read_table(spark, data_dir, "segment_rules")
    return trends.compute_daily_segment_growth(views, rules)


def running_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and estimated cumulative counts of users in both segments, per site and day."""
    return trends.compute_cumulative_overlap(
        read_site_views(spark, data_dir), DEFAULT_SEGMENTS, by=["site"]
    )


def rolling_exact_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, weekly and monthly active users for each day, overall and per segment."""
    active_users = trends.count_trailing_users(
        read_table(spark, data_dir, "page_views"), DEFAULT_SEGMENTS, lengths=(1, 7, 28)
    )
    return active_users.withColumn("stickiness", try_divide("users_1d", "users_28d"))


def rolling_approx_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique users over trailing 7-day and 28-day windows, per site and day."""
    return trends.estimate_trailing_users(
        read_site_views(spark, data_dir), lengths=(7, 28), by=["site"]
    ).drop("views_28d")


def approx_weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retained, gained and churned users week over week."""
    return trends.estimate_weekly_churn(read_table(spark, data_dir, "page_views"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return trends.compute_cohort_retention(read_table(spark, data_dir, "page_views"))


def reach_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's reach curve (unique users against views) and forecast its users at double the traffic."""
    return trends.fit_reach_curve(
        trends.compute_reach_curve(read_site_views(spark, data_dir), ["site"]), ["site"]
    )

"""Jobs that measure audience overlap between segments, sites, lists and assets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdgauge.functions.periods import month_start
from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import co_audience, overlap, similarity
from crowdgauge.sources.tables import read_site_views, read_table


def approx_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shared user count for each pair of defined segments, using one sketch per segment."""
    views = read_table(spark, data_dir, "page_views")
    rules = read_table(spark, data_dir, "segment_rules")
    return overlap.estimated_segment_overlap(views, rules)


def exact_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact shared user count for each pair of defined segments."""
    views = read_table(spark, data_dir, "page_views")
    rules = read_table(spark, data_dir, "segment_rules")
    return overlap.exact_segment_overlap(views, rules)


def approx_three_way_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of monthly active users who belong to both lifetime segments."""
    views = read_table(spark, data_dir, "page_views").withColumn(
        "month_start", month_start("received_at")
    )
    return overlap.overlap_with_lifetime(views, DEFAULT_SEGMENTS, "month_start")


def site_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap for each pair of sites, as a user count and as a share of the first site's audience."""
    matrix = co_audience.overlap_matrix(
        read_site_views(spark, data_dir), _read_sites(spark, data_dir)
    )
    return matrix.filter("site_a != site_b").withColumn(
        "share_of_a", col("shared_users") / col("users_a")
    )


def exclusive_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's exclusive reach: the number of its users who visit no other site in the network."""
    return overlap.exclusive_reach(read_site_views(spark, data_dir), "site")


def list_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap and affinity (lift in visit probability) for each audience list and site."""
    lists = read_table(spark, data_dir, "audience_lists").select("user_id", "list_name")
    affinities = co_audience.compute_affinities(
        lists, read_site_views(spark, data_dir), _read_sites(spark, data_dir)
    )
    return affinities.withColumnsRenamed(
        {"group_users": "list_viewers", "item_users": "site_users"}
    )


def similar_assets(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most similar assets for each asset, ranked by audience overlap."""
    return similarity.find_most_similar_items(
        read_table(spark, data_dir, "page_views"), "asset_id", limit
    )


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets by audience overlap, and compute each cluster's unduplicated reach.

    Two assets are connected if they share at least five users and have a Jaccard similarity of at least 0.1.
    """
    views = read_table(spark, data_dir, "page_views")
    clusters = similarity.cluster_by_overlap(
        views, "asset_id", min_shared=5, min_jaccard=Fraction(1, 10)
    )
    return clusters.withColumnRenamed("cluster_items", "cluster_assets")


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assets").select("site").dropna()

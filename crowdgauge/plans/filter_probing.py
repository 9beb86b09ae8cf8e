"""Jobs that probe stored Bloom filters instead of joining against the member rows.

If `filters` (the output folder of a build job) is given, a job loads the filters from it and fails if they are missing.
Otherwise it first builds the filters it needs and writes them to its own output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crowdgauge.functions import sketches
from crowdgauge.functions.bloom import FilterShape
from crowdgauge.functions.periods import week_start
from crowdgauge.functions.segments import DEFAULT_SEGMENTS
from crowdgauge.operators import bloom_build, bloom_probe
from crowdgauge.operators.newcomers import count_new_users
from crowdgauge.operators.parsing import filter_valid_rows, check_view_ids
from crowdgauge.operators.rules import explode_by_segment
from crowdgauge.plans.filter_building import (
    store_profile_filters,
    store_provider_filters,
)
from crowdgauge.sources.filter_store import FilterStore
from crowdgauge.sources.messages import POSITION_COLUMNS
from crowdgauge.sources.scratch import materialize, resolve_output_folder
from crowdgauge.sources.tables import read_table
from crowdgauge.sources.versioned import VersionedTable, overwrite_table

_VIEW_COLUMNS = ("user_id", "asset_id", "received_at")


def bloom_tag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: str | None = None,
) -> DataFrame:
    """Tag each id-only view with one membership flag per segment, using the provider's filters."""
    segment_names = list(DEFAULT_SEGMENTS)
    if filters is None:
        filters = resolve_output_folder(spark, output)
        store_provider_filters(spark, data_dir, filters)
    ids = filter_valid_rows(
        check_view_ids(read_table(spark, data_dir, "id_messages"))
    ).select(*POSITION_COLUMNS, "user_key", "user_id")
    return bloom_probe.tag(
        ids, "user_key", FilterStore(spark, filters).load(segment_names), segment_names
    )


def filter_flagged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: str | None = None,
) -> DataFrame:
    """Return the id-only views for each segment, selected by its Bloom filter membership flag."""
    flags = {name: f"in_{name}" for name in DEFAULT_SEGMENTS}
    return explode_by_segment(bloom_tag(spark, data_dir, output, filters), flags).drop(
        *flags.values()
    )


def bloom_semi_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segment: str = "age_18_34",
    filters: str | None = None,
) -> DataFrame:
    """Return views from users whose profile matches the segment, possibly with a few false positives."""
    if filters is None:
        filters = resolve_output_folder(spark, output)
        store_profile_filters(
            spark, data_dir, filters, {segment: DEFAULT_SEGMENTS[segment]}
        )
    views = read_table(spark, data_dir, "page_views").select(*_VIEW_COLUMNS)
    return bloom_probe.keep_members(
        views, "user_id", FilterStore(spark, filters).load([segment]), segment
    )


def bloom_suppress_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_name: str = "opt_out",
    false_positive_rate: float = 0.001,
) -> DataFrame:
    """Drop all views from users on a suppression list. False positives may drop a few other users' views too.

    Writes the remaining, shareable views to `views`.
    """
    folder = resolve_output_folder(spark, output)
    suppressed_users = read_table(spark, data_dir, "audience_lists").filter(
        col("list_name") == list_name
    )
    shape = FilterShape.for_rate(
        suppressed_users.agg(sketches.distinct_count_upper_bound("user_id")).first()[0],
        false_positive_rate,
    )
    suppression_filter = bloom_build.build_segment_filters(
        suppressed_users, "user_id", {"listed": "true"}, shape
    )
    filters = overwrite_table(suppression_filter, f"{folder}/filters")
    views = read_table(spark, data_dir, "page_views").select(*_VIEW_COLUMNS)
    return overwrite_table(
        bloom_probe.drop_members(views, "user_id", filters, "listed"), f"{folder}/views"
    )


def bloom_list_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    false_positive_rate: float = 0.001,
) -> DataFrame:
    """Estimate each audience list's reach among viewers by probing its filter instead of joining its members."""
    lists = read_table(spark, data_dir, "audience_lists")
    sized_filters = bloom_build.build_sized_filters(
        lists, "user_id", ["list_name"], false_positive_rate, size_classes=True
    )
    filters = overwrite_table(
        sized_filters, f"{resolve_output_folder(spark, output)}/filters"
    )
    viewers = materialize(
        read_table(spark, data_dir, "page_views").select("user_id").dropna().distinct()
    )
    return (
        bloom_build.describe_filters(filters)
        .withColumn("viewers", viewers.groupBy().count().scalar())
        .join(bloom_probe.count_hits(viewers, "user_id", filters), "list_name", "left")
        .selectExpr(
            "list_name", "members", "viewers", "coalesce(hits, 0) AS approx_reached"
        )
    )


def bloom_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count weekly active users, and estimate new users with a cumulative filter of previously seen users.

    Rerunning on later weeks with the same output updates the stored filter incrementally.
    """
    views = read_table(spark, data_dir, "page_views").withColumn(
        "week_start", week_start("received_at")
    )
    return count_new_users(
        views,
        "week_start",
        VersionedTable(spark, f"{resolve_output_folder(spark, output)}/filters"),
    )

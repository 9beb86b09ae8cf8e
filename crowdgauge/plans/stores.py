"""Persisted sketches and member tables, maintained by incremental merges instead of rescanning the views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, hll_union_agg, least

from crowdgauge.functions import sketches
from crowdgauge.functions.columns import sum_columns
from crowdgauge.functions.periods import month_start, week_start
from crowdgauge.functions.segments import DEFAULT_SEGMENTS, with_all_users_segment
from crowdgauge.operators import sketch_store
from crowdgauge.operators.erasure import SKETCH_KEY, AudienceState
from crowdgauge.operators.uniques import compute_member_spans
from crowdgauge.operators.upsert import (
    replace_load_contribution,
    split_by_load_date,
    upsert_buckets,
)
from crowdgauge.sources.bucketed import BucketedTable
from crowdgauge.sources.scratch import resolve_output_folder
from crowdgauge.sources.tables import read_site_views, read_table
from crowdgauge.sources.versioned import VersionedTable, overwrite_table


def sketch_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a mergeable user sketch per day, asset and segment, and return estimates from the reloaded sketches.

    Writes to `sketches`, overwriting only the day partitions present in the input.
    """
    views = read_table(spark, data_dir, "page_views").withColumn(
        "day", col("received_at").cast("date")
    )
    daily_sketches = sketch_store.build_segment_sketches(
        views, DEFAULT_SEGMENTS, ["day", "asset_id"]
    ).hint("rebalance", "day")
    stored_sketches = overwrite_table(
        daily_sketches,
        f"{resolve_output_folder(spark, output)}/sketches",
        col("day"),
        keep_other_parts=True,
    )
    return sketch_store.with_estimates(stored_sketches)


def merge_sketches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each site's weekly, monthly and lifetime users by rolling up its stored daily sketches.

    Writes the sketches to `daily` and `merged` so they can be merged further.
    """
    folder = resolve_output_folder(spark, output)
    views_by_site_day = read_site_views(spark, data_dir).groupBy(
        "site", col("received_at").cast("date").alias("day")
    )
    daily_sketches = overwrite_table(
        views_by_site_day.agg(sketches.sketch("user_id").alias("sketch")),
        f"{folder}/daily",
    )
    return sketch_store.with_estimates(
        overwrite_table(
            sketch_store.roll_up_daily_sketches(daily_sketches, ["site"]),
            f"{folder}/merged",
        )
    )


def merge_user_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each segment's exact members, with first-seen and last-seen timestamps, in monthly increments.

    Upserts into `members`, which is bucketed so that only the incoming rows are shuffled. Loads are idempotent
    and can be applied in any order.
    """
    storage = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/members", keep=2
    )
    members = BucketedTable(storage, ["segment", "user_id"])
    views = read_table(spark, data_dir, "page_views").withColumn(
        "load", month_start("received_at")
    )
    for _, member_spans in split_by_load_date(
        compute_member_spans(views, with_all_users_segment(DEFAULT_SEGMENTS), ["load"]),
        "load",
    ):
        upsert_buckets(
            members, member_spans, {"first_seen": least, "last_seen": greatest}
        )
    return storage.read()


def upsert_late_view_sketches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain view counts and estimated users per event date from weekly loads that include late-arriving views.

    Upserts into `days`, which stores each load's contribution to a day. Reloading a week, for example because
    it was incomplete on the first run, replaces that week's previous contributions.
    """
    daily_table = VersionedTable(spark, f"{resolve_output_folder(spark, output)}/days")
    views = read_table(spark, data_dir, "page_views").withColumn(
        "load", week_start("received_at")
    )
    received_bounds = [
        F.min("first_received").cast("string"),
        F.max("last_received").cast("string"),
    ]
    for _, updates in split_by_load_date(
        sketch_store.build_viewing_day_sketches(views, ["load"]), "load"
    ):
        replace_load_contribution(
            daily_table,
            updates,
            "day",
            *[timestamp or "" for timestamp in updates.agg(*received_bounds).first()],
        )
    merged_sketches = (
        daily_table.read()
        .groupBy("day")
        .agg(
            *sum_columns("views", "late_views"), hll_union_agg("sketch").alias("sketch")
        )
    )
    return sketch_store.with_estimates(merged_sketches)


def erase_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_name: str = "opt_out",
) -> DataFrame:
    """Erase a list's users from the stored members and daily sketches, and return the outcome for each sketch.

    If the output folder has no audience state yet, the state is first built from the views.
    """
    state = AudienceState(spark, resolve_output_folder(spark, output))
    views = read_table(spark, data_dir, "page_views")
    if not state.exists():
        state.build(views)
    users_to_erase = read_table(spark, data_dir, "audience_lists").filter(
        col("list_name") == list_name
    )
    return erase_from_state(state, views, users_to_erase)


def erase_from_state(
    state: AudienceState, views: DataFrame, users: DataFrame
) -> DataFrame:
    """Erase the users and return each original sketch's `erased_users`, `outcome`, and reloaded `views` and estimate.

    Logs a warning listing any copies left by earlier runs, since a job deletes only the data it wrote itself.
    """
    affected_sketches = state.erase(views, users)
    if stale_copies := state.earlier_copies():
        logging.getLogger(__name__).warning(
            "To complete the erasure, delete these folders:\n%s",
            "\n".join(stale_copies),
        )
    combined = sketch_store.with_estimates(state.sketches.read()).unionByName(
        affected_sketches, allowMissingColumns=True
    )
    outcome = expr(
        "CASE WHEN erased_users = 0 THEN 'kept' WHEN views = 0 THEN 'dropped' ELSE 'rebuilt' END"
    )
    metrics = combined.groupBy(*SKETCH_KEY).agg(
        *sum_columns("erased_users", "views", "approx_users")
    )
    return metrics.select(
        *SKETCH_KEY, "erased_users", "views", outcome.alias("outcome"), "approx_users"
    )

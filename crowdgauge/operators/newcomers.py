"""Classify users as new or returning with a Bloom filter instead of the exact lifetime set.

Uses a scalable Bloom filter (Almeida et al., 2007). New users are inserted into the last layer. When it is full, a
larger layer with half its false-positive rate is added, which keeps the combined rate below the target.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
)

from crowdgauge.functions import sketches
from crowdgauge.functions.bloom import FilterShape
from crowdgauge.operators.bloom_build import (
    accumulate_filters,
    build_filters,
    describe_filters,
)
from crowdgauge.operators.bloom_probe import probe_matching_filter
from crowdgauge.sources.constants import constant_table
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.versioned import Version, VersionedTable

# A new layer's capacity is this multiple of the previous capacity or the batch's user count, whichever is larger.
GROWTH_FACTOR = 3


def count_new_users(
    views: DataFrame,
    period_col: str,
    filter_table: VersionedTable,
    false_positive_rate: float = 0.03,
) -> DataFrame:
    """Count the exact `active_users` and the `approx_new_users` among them for each date in `period_col`.

    `filter_table` stores a cumulative Bloom filter per period, which later batches can extend without limit. A
    returning user is never counted as new, but a false positive counts a new user as returning.
    """
    active_users = materialize(views.select(period_col, "user_id").dropna().distinct())
    batch_dates, max_users = active_users.agg(
        sort_array(collect_set(period_col)),
        sketches.distinct_count_upper_bound("user_id"),
    ).first()
    current_version = filter_table.current()
    capacities = (
        current_version.notes["capacities"]
        if current_version and current_version.parts
        else []
    )
    affected_dates = (
        _get_affected_dates(current_version, batch_dates) if current_version else []
    )
    dates = sorted({*batch_dates, *affected_dates})

    def stage_filters(capacities: list[int]) -> tuple[Version, bool]:
        """Add the batch to the last layer. Return the staged version and whether the layer meets its target rate."""
        layer = len(capacities) - 1
        target_rate = false_positive_rate / 2 ** len(capacities)
        filter_keys = constant_table(
            views.sparkSession,
            [(day, layer) for day in batch_dates],
            f"{period_col} date, layer int",
        )
        members = active_users.withColumn("layer", lit(layer))
        shape = FilterShape.for_rate(capacities[-1], target_rate)
        updates = build_filters(
            members, "user_id", filter_keys, shape, repeats=False
        ).drop("members")
        if affected_dates:
            updates = updates.unionByName(
                filter_table.read(map(str, affected_dates), current_version)
            )
        filters = accumulate_filters(updates, period_col, dates)
        metadata = {"capacities": capacities}
        version = filter_table.stage(
            filters, col(period_col), keep_other_parts=True, notes=metadata
        )
        filter_stats = describe_filters(
            filter_table.read(map(str, dates[-1:]), version).filter(
                col("layer") == layer
            )
        )
        return (
            version,
            filter_stats.filter(col("false_positive_rate") > target_rate).isEmpty(),
        )

    version, within_capacity = (
        stage_filters(capacities) if capacities else (None, False)
    )
    while not within_capacity:
        capacities = [*capacities, GROWTH_FACTOR * max([max_users, *capacities[-1:]])]
        version, within_capacity = stage_filters(capacities)
    filter_table.publish(version)

    date_array = lit(dates).cast("array<date>")
    next_date = get(date_array, array_position(date_array, col(period_col)).cast("int"))
    previous_filters = (
        filter_table.read(map(str, dates), version)
        .withColumn(period_col, next_date)
        .filter(isnotnull(period_col))
    )
    probed_df = active_users.withColumn("known", lit(False))
    for layer in range(len(capacities)):
        probed_df = probe_matching_filter(
            probed_df,
            "user_id",
            previous_filters.filter(col("layer") == layer).drop("layer"),
        )
        probed_df = probed_df.withColumn("known", expr("known OR accepted")).drop(
            "accepted"
        )
    return probed_df.groupBy(period_col).agg(
        count("*").alias("active_users"),
        count_if(~col("known")).alias("approx_new_users"),
    )


def _get_affected_dates(version: Version, batch_dates: list[date]) -> list[date]:
    """Return the stored periods a batch depends on or updates: the last one before it and all later ones."""
    stored_dates = sorted(map(date.fromisoformat, version.parts))
    return (
        stored_dates[max(0, bisect_left(stored_dates, batch_dates[0]) - 1) :]
        if batch_dates
        else []
    )

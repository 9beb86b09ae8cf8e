"""Test that each sketch-based job stays within its error bounds relative to the exact results."""

import math

import pytest

from crowdgauge.plans import (
    overlaps,
    overlaps_sql,
    planning,
    reports,
    reports_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
    uniques,
    uniques_sql,
)
from crowdgauge.plans.common_sql import SITE_VIEWS
from tests.warehouse import (
    assert_plans_scalable,
    assert_within_bounds,
    relative_error_bounds,
    collect_dicts,
    segments_union,
)

# Relative tolerances: four sketch standard errors for jobs that return few estimates, five for those that return many.
FEW, MANY = 0.065, 0.08


def two_weeks(row):
    return row["approx_users"] + row["approx_lost"]


CASES = {
    uniques.approx_uniques: (
        uniques_sql.TRUE_AUDIENCE_SIZE,
        [],
        {"approx": relative_error_bounds(FEW)},
    ),
    uniques.approx_uniques_by_segment: (
        uniques_sql.TRUE_SEGMENT_USERS,
        ["segment"],
        {"approx": relative_error_bounds(FEW)},
    ),
    uniques.site_section_rollup: (
        uniques_sql.TRUE_SECTION_ROLLUP,
        ["grain", "site", "site_section"],
        {"approx": relative_error_bounds(MANY)},
    ),
    stores.sketch_users: (
        stores_sql.TRUE_DAILY_ASSET_USERS,
        ["day", "asset_id", "segment"],
        {"approx": relative_error_bounds(MANY)},
    ),
    stores.merge_sketches: (
        stores_sql.TRUE_SITE_ROLLUPS,
        ["site", "grain", "period_start"],
        {"approx": relative_error_bounds(MANY)},
    ),
    stores.upsert_late_view_sketches: (
        stores_sql.TRUE_VIEWING_DAYS,
        ["day"],
        {"approx": relative_error_bounds(MANY)},
    ),
    stores.erase_users: (
        stores_sql.TRUE_ERASED_SKETCHES,
        ["day", "asset_id", "segment"],
        {"approx": relative_error_bounds(MANY)},
    ),
    trends.running_approx_uniques: (
        trends_sql.TRUE_CUMULATIVE_SITE_USERS,
        ["site", "day"],
        {"approx": relative_error_bounds(MANY)},
    ),
    trends.rolling_approx_uniques: (
        trends_sql.TRUE_TRAILING_SITE_USERS,
        ["site", "day"],
        {"approx": relative_error_bounds(MANY)},
    ),
    trends.running_overlap: (
        trends_sql.TRUE_CUMULATIVE_SITE_OVERLAP,
        ["site", "day"],
        {"approx": relative_error_bounds(MANY, lambda row: row["exact_union_total"])},
    ),
    trends.approx_weekly_churn: (
        trends_sql.TRUE_WEEKLY_CHURN,
        ["week_start"],
        {
            "approx_users": relative_error_bounds(MANY),
            "approx": relative_error_bounds(FEW, two_weeks),
        },
    ),
    overlaps.approx_overlap: (
        overlaps_sql.TRUE_SEGMENT_OVERLAP,
        ["segment_a", "segment_b"],
        {
            "approx_overlap": relative_error_bounds(
                FEW, lambda row: row["approx_union"]
            ),
            "approx": relative_error_bounds(MANY),
        },
    ),
    overlaps.approx_three_way_overlap: (
        overlaps_sql.TRUE_THREE_WAY_OVERLAP,
        ["month_start"],
        {
            "approx_overlap": relative_error_bounds(
                MANY, lambda row: row["approx_union"]
            ),
            "approx": relative_error_bounds(FEW),
        },
    ),
    streams.stream_audience_report: (
        streams_sql.TRUE_TOPIC_TOTALS,
        [],
        {
            "approx_overlap": relative_error_bounds(FEW, segments_union),
            "approx": relative_error_bounds(FEW),
        },
    ),
    streams.stream_bloom_report: (
        streams_sql.TRUE_ENRICHED_ID_TOTALS,
        [],
        {
            "approx_overlap": relative_error_bounds(FEW, segments_union),
            "approx": relative_error_bounds(FEW),
        },
    ),
    streams.stream_asset_uniques: (
        streams_sql.TRUE_ASSET_TOTALS,
        ["asset_id"],
        {
            "approx_overlap": relative_error_bounds(MANY, segments_union),
            "approx": relative_error_bounds(MANY),
        },
    ),
    streams.stream_batch_uniques: (
        streams_sql.TRUE_USERS_PER_SECOND,
        ["period"],
        {"approx": relative_error_bounds(MANY)},
    ),
    streams.stream_sliding_uniques: (
        streams_sql.TRUE_SLIDING_USERS,
        ["window_start"],
        {"approx": relative_error_bounds(MANY)},
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_estimates_are_within_error_bounds(spark, warehouse, written_plans, job):
    reference_sql, key_cols, bounds = CASES[job]
    result_df = job(spark, warehouse.path)
    assert_within_bounds(result_df, warehouse.query(reference_sql), key_cols, bounds)
    assert_plans_scalable(result_df, written_plans)


def test_audience_report(spark, warehouse):
    expected = warehouse.query(
        rf"SELECT *, COLUMNS('exact_(.*)') AS 'approx_\1' FROM ({reports_sql.HOURLY_EXACT_REPORT})"
    )
    bounds = {
        "approx_overlap": relative_error_bounds(MANY, segments_union),
        "approx": relative_error_bounds(MANY),
    }
    assert_within_bounds(
        reports.audience_report(spark, warehouse.path), expected, ["period"], bounds
    )


def test_heavy_users(spark, warehouse):
    views_by_user = {
        row["user_id"]: row["views"]
        for row in warehouse.rows(uniques_sql.VIEWS_PER_USER)
    }
    total_views = sum(views_by_user.values())
    heavy_users = collect_dicts(uniques.approx_heavy_users(spark, warehouse.path))

    assert {
        user_id
        for user_id, count in views_by_user.items()
        if 1000 * count >= total_views
    } <= {row["user_id"] for row in heavy_users}
    for row in heavy_users:
        assert row["total_views"] == total_views
        assert views_by_user[row["user_id"]] >= total_views / 2000
        assert (
            abs(row["approx_views"] - views_by_user[row["user_id"]])
            <= total_views / 2000
        )


def test_accuracy_by_precision(spark, warehouse):
    users_by_segment = {
        row["segment"]: row["users"]
        for row in warehouse.rows(uniques_sql.DEFAULT_SEGMENT_USERS)
    }
    trials = collect_dicts(uniques.sketch_accuracy_by_precision(spark, warehouse.path))

    assert (
        len({(row["segment"], row["precision_bits"]) for row in trials})
        == len(trials)
        == 15
    )
    for row in trials:
        exact_count = users_by_segment[row["segment"]]
        num_registers = 2 ** row["precision_bits"]
        assert row["exact_users"] == exact_count
        assert abs(row["approx_users"] - exact_count) <= max(
            3, 5.2 * exact_count / math.sqrt(num_registers)
        )
        assert row["relative_error"] == (
            (row["approx_users"] - exact_count) / exact_count if exact_count else None
        )
        assert row["sketch_bytes"] <= 2 * num_registers


def test_approx_greedy_reach_plan_is_near_optimal_at_each_step(spark, warehouse):
    reference_sql = f"SELECT site, list(DISTINCT user_id) AS users FROM {SITE_VIEWS} WHERE age_band = '18-34' GROUP BY ALL"
    audiences = {
        row["site"]: set(row["users"]) for row in warehouse.rows(reference_sql)
    }
    plan = collect_dicts(
        planning.approx_greedy_reach_plan(spark, warehouse.path).orderBy("step")
    )

    assert [row["step"] for row in plan] == list(range(1, min(10, len(audiences)) + 1))
    reached_users = set()
    for row in plan:
        max_reach = max(
            len(reached_users | audience) for audience in audiences.values()
        )
        reached_users |= audiences.pop(row["site"])
        assert len(reached_users) >= (1 - MANY) * max_reach - 3
        assert abs(row["approx_total_users"] - len(reached_users)) <= max(
            3, MANY * len(reached_users)
        )

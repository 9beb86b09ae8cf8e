"""Test that each exact job returns the same rows as its reference SQL query."""

import pytest

from crowdgauge.plans import (
    filter_building,
    filter_building_sql,
    overlaps,
    overlaps_sql,
    planning,
    planning_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    segment_sources,
    segment_sources_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
    uniques,
    uniques_sql,
)
from tests.warehouse import (
    assert_plans_scalable,
    assert_same_rows,
    assert_within_bounds,
)

REFERENCE_QUERIES = {
    reports.write_report: reports_sql.REPORT_LINES,
    reports.asset_audience_report: reports_sql.ASSET_TOTALS,
    reports.profile_audience_report: reports_sql.DAILY_PROFILE_REPORT,
    reports.events_audience_report: reports_sql.HOURLY_EVENTS_REPORT,
    records.message_values: records_sql.PAYLOADS,
    records.parse_views: records_sql.TYPED_VIEWS,
    records.quarantine_view_lines: records_sql.MALFORMED_VIEWS,
    records.parse_view_ids: records_sql.TYPED_IDS,
    records.parse_segments: records_sql.TYPED_SEGMENTS,
    records.filter_segment: records_sql.SEGMENT_VIEWS,
    records.user_ids: records_sql.STREAMED_USER_IDS,
    records.write_view_lines: records_sql.VIEW_LINES,
    records.write_segments: records_sql.SEGMENT_FILE_LINES,
    segment_sources.segment_file_audit: segment_sources_sql.FILE_AUDIT,
    segment_sources.segment_file_match_rate: segment_sources_sql.MATCH_RATE,
    segment_sources.declared_vs_profile_segments: segment_sources_sql.DECLARED_VS_PROFILED,
    segment_sources.segment_history: segment_sources_sql.MEMBERSHIP_SPELLS,
    uniques.record_count: uniques_sql.RECORD_COUNT,
    uniques.views_per_user: uniques_sql.VIEWS_PER_USER,
    uniques.exact_uniques: uniques_sql.AUDIENCE_SIZE,
    uniques.exact_uniques_by_segment: uniques_sql.SEGMENT_SHARES,
    uniques.top_assets_by_uniques: uniques_sql.TOP_ASSETS,
    uniques.demographic_cube: uniques_sql.DEMOGRAPHIC_CUBE,
    uniques.reach_by_frequency: uniques_sql.FREQUENCIES,
    stores.merge_user_sets: stores_sql.MEMBER_SPANS,
    trends.running_exact_uniques: trends_sql.DAILY_SEGMENT_GROWTH,
    trends.rolling_exact_uniques: trends_sql.TRAILING_USERS,
    trends.weekly_cohort_retention: trends_sql.COHORT_RETENTION,
    overlaps.exact_overlap: overlaps_sql.SEGMENT_OVERLAP,
    overlaps.site_overlap_matrix: overlaps_sql.SITE_OVERLAP,
    overlaps.exclusive_site_reach: overlaps_sql.EXCLUSIVE_REACH,
    overlaps.list_site_overlap: overlaps_sql.LIST_SITE_AFFINITY,
    overlaps.similar_assets: overlaps_sql.SIMILAR_ASSETS,
    overlaps.audience_clusters: overlaps_sql.ASSET_CLUSTERS,
    planning.greedy_reach_plan: planning_sql.GREEDY_ASSET_PLAN,
    filter_building.save_filters: filter_building_sql.RULE_FILTERS,
    filter_building.export_portable_filters: filter_building_sql.PORTABLE_WORDS,
    streams.stream_exact_audience_report: streams_sql.TOPIC_TOTALS,
    streams.stream_lookup_report: streams_sql.ENRICHED_ID_TOTALS,
    streams.stream_warm_start: streams_sql.WARM_START_TOTALS,
    streams.stream_restart_recovery: streams_sql.RECONCILED_TOTALS,
    streams.read_view_stream: streams_sql.LANDED_MESSAGES,
    streams.stream_views_per_user: streams_sql.VIEWS_PER_KEY,
    streams.stream_carry_forward: streams_sql.REPORT_PER_SECOND,
    streams.stream_event_time_uniques: streams_sql.USERS_PER_VIEWING_MINUTE,
    streams.stream_first_seen_users: streams_sql.FIRST_VIEWS,
    streams.stream_overlap_entries: streams_sql.OVERLAP_ENTRIES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, warehouse, written_plans, job):
    result_df = job(spark, warehouse.path)
    assert_same_rows(result_df, warehouse.query(REFERENCE_QUERIES[job]))
    assert_plans_scalable(result_df, written_plans)


def test_reach_curve_fit(spark, warehouse):
    def rounding_error_bounds(exact, _):
        return exact - 1e-9 * max(1, abs(exact)), exact + 1e-9 * max(1, abs(exact))

    bounds = dict.fromkeys(
        ["intercept", "slope", "forecast_users"], rounding_error_bounds
    )
    expected = warehouse.query(trends_sql.REACH_CURVES)
    assert_within_bounds(
        trends.reach_curve_fit(spark, warehouse.path), expected, ["site"], bounds
    )

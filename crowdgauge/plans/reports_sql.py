"""DuckDB reference queries for the expected output of the `reports` jobs."""

from crowdgauge.plans.common_sql import audience_totals_sql, exact_report_sql

HOURLY_EXACT_REPORT = exact_report_sql("page_views", "hour")

REPORT_LINES = f"""
    SELECT period, unnest(range(1, 9))::INT AS line_no, 'OUT: ' || unnest([
        'Total records processed: ' || records,
        'Exact distinct ids this batch: ' || exact_all_batch,
        'Exact distinct ids overall: ' || exact_all_total,
        'Exact distinct males this batch: ' || exact_male_batch,
        'Exact distinct males overall: ' || exact_male_total,
        'Exact distinct 18-34s this batch: ' || exact_age_18_34_batch,
        'Exact distinct 18-34s overall: ' || exact_age_18_34_total,
        'Exact intersection 18-34 males: ' || exact_overlap_total
    ]) AS line
    FROM ({HOURLY_EXACT_REPORT})"""

ASSET_TOTALS = audience_totals_sql("page_views", "exact", by="asset_id,")

_PROFILED_VIEWS = "(SELECT received_at, user_id FROM page_views) LEFT JOIN user_profiles USING (user_id)"

DAILY_PROFILE_REPORT = f"SELECT period::DATE AS day, * EXCLUDE (period) FROM ({exact_report_sql(_PROFILED_VIEWS, 'day')})"

HOURLY_EVENTS_REPORT = exact_report_sql(
    "(SELECT ts AS received_at, * FROM events LEFT JOIN customer ON c_custkey = user_id WHERE ts IS NOT NULL)",
    "hour",
    a=("a", "c_nationkey % 2 = 0"),
    b=("b", "c_mktsegment = 'BUILDING'"),
)

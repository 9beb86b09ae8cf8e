"""DuckDB reference queries for the `uniques` jobs. `TRUE_` queries return the exact values that a job estimates."""

from crowdgauge.plans.common_sql import IN_SEGMENT, THREE_SEGMENTS, matching_rules_sql

RECORD_COUNT = (
    "SELECT count(*) AS records, count(user_id) AS records_with_user FROM page_views"
)

VIEWS_PER_USER = "SELECT user_id, count(*) AS views FROM page_views WHERE user_id IS NOT NULL GROUP BY ALL"

AUDIENCE_SIZE = "SELECT count(DISTINCT user_id) AS users FROM page_views"

TRUE_AUDIENCE_SIZE = f"SELECT users AS approx_users FROM ({AUDIENCE_SIZE})"

SEGMENT_SHARES = f"""
    SELECT segment, count(received_at) AS views, count(DISTINCT user_id) AS users,
           users / nullif(({AUDIENCE_SIZE}), 0) AS audience_share
    FROM segment_rules LEFT JOIN {matching_rules_sql("page_views")} USING (segment) GROUP BY segment"""

TRUE_SEGMENT_USERS = (
    f"SELECT segment, views, users AS approx_users FROM ({SEGMENT_SHARES})"
)

TOP_ASSETS = f"""
    SELECT segment, week_start,
           row_number() OVER (PARTITION BY segment, week_start ORDER BY users DESC, asset_id)::INT AS place,
           asset_id, users, views
    FROM (
        SELECT segment, date_trunc('week', received_at)::DATE AS week_start, asset_id,
               count(DISTINCT user_id) AS users, count(*) AS views
        FROM {matching_rules_sql("page_views")} WHERE asset_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
    ) QUALIFY place <= 10"""

DEMOGRAPHIC_CUBE = """
    SELECT month_start, coalesce(age_code, 'all') AS age_band, coalesce(gender_code, 'all') AS gender,
           count(*) AS views, count(DISTINCT user_id) AS users
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS month_start, user_id,
               if(age_band IN ('12-17', '18-34', '35-49', '50-64', '65+'), age_band, 'other') AS age_code,
               if(gender IN ('M', 'F'), gender, 'other') AS gender_code
        FROM page_views
    ) GROUP BY month_start, CUBE (age_code, gender_code)"""

TRUE_SECTION_ROLLUP = """
    SELECT CASE grouping(site, site_section) WHEN 0 THEN 'section' WHEN 1 THEN 'site' ELSE 'network' END AS grain,
           site, site_section, count(*) AS views, count(DISTINCT user_id) AS approx_users
    FROM page_views LEFT JOIN assets USING (asset_id) GROUP BY ROLLUP (site, site_section) HAVING views > 0"""

FREQUENCIES = f"""
    SELECT segment, frequency, count(*) AS users,
           sum(count(*)) OVER (PARTITION BY segment ORDER BY frequency DESC)::BIGINT AS users_at_least
    FROM (
        SELECT segment, user_id, count(*) AS frequency FROM page_views JOIN {THREE_SEGMENTS} ON {IN_SEGMENT}
        WHERE user_id IS NOT NULL GROUP BY ALL
    ) GROUP BY segment, frequency"""

DEFAULT_SEGMENT_USERS = f"""
    SELECT segment, count(DISTINCT user_id) AS users
    FROM {THREE_SEGMENTS} LEFT JOIN page_views ON {IN_SEGMENT} GROUP BY ALL"""

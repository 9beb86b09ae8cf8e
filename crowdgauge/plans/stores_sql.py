"""DuckDB reference queries for the `stores` jobs. `TRUE_` queries return the exact values that a job estimates."""

from crowdgauge.plans.common_sql import IN_SEGMENT, SITE_VIEWS, THREE_SEGMENTS

_MEMBER_VIEWS = f"(SELECT * FROM page_views JOIN {THREE_SEGMENTS} ON {IN_SEGMENT} WHERE user_id IS NOT NULL)"

TRUE_DAILY_ASSET_USERS = f"""
    SELECT received_at::DATE AS day, asset_id, segment, count(*) AS views, count(DISTINCT user_id) AS approx_users
    FROM {_MEMBER_VIEWS} GROUP BY ALL"""

TRUE_SITE_ROLLUPS = f"""
    SELECT site, grain, period_start, count(DISTINCT day) AS days_merged, count(DISTINCT user_id) AS approx_users
    FROM (
        SELECT site, day, user_id, unnest(['week', 'month', 'lifetime']) AS grain,
               unnest([date_trunc('week', day), date_trunc('month', day), first_day])::DATE AS period_start
        FROM (SELECT *, min(day) OVER (PARTITION BY site) AS first_day FROM {SITE_VIEWS})
    ) GROUP BY ALL"""

MEMBER_SPANS = f"""
    SELECT segment, user_id, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM {_MEMBER_VIEWS} GROUP BY ALL"""

TRUE_VIEWING_DAYS = """
    SELECT day, count(*) AS views, count(*) FILTER (received_at::DATE > day) AS late_views,
           count(DISTINCT user_id) AS approx_users
    FROM (SELECT *, if(viewed_at <= received_at, viewed_at, received_at)::DATE AS day FROM page_views) GROUP BY day"""

TRUE_ERASED_SKETCHES = f"""
    SELECT received_at::DATE AS day, asset_id, segment, count(DISTINCT listed) AS erased_users,
           count(*) - count(listed) AS views,
           CASE WHEN erased_users = 0 THEN 'kept' WHEN views = 0 THEN 'dropped' ELSE 'rebuilt' END AS outcome,
           count(DISTINCT user_id) - erased_users AS approx_users
    FROM {_MEMBER_VIEWS}
    LEFT JOIN (SELECT DISTINCT user_id AS listed FROM audience_lists WHERE list_name = 'opt_out') ON listed = user_id
    GROUP BY day, asset_id, segment"""

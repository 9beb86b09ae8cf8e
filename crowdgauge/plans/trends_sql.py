"""DuckDB reference queries for the `trends` jobs. `TRUE_` queries return the exact values that a job estimates."""

from crowdgauge.plans.common_sql import (
    ARCHIVE_DAYS,
    IN_SEGMENT,
    SITE_VIEWS,
    THREE_SEGMENTS,
    matching_rules_sql,
)

# Join each day in a site's date range to all visits to that site on or before that day.
_CUMULATIVE_VISITS = f"""(
    WITH visits AS (
        SELECT site, day AS visit_day, user_id, count(*) AS views, bool_or(gender = 'M') AS male,
               bool_or(age_band = '18-34') AS young
        FROM {SITE_VIEWS} GROUP BY ALL
    ), days AS (
        SELECT site, unnest(generate_series(min(visit_day), max(visit_day), INTERVAL 1 DAY))::DATE AS day
        FROM visits GROUP BY site
    )
    SELECT * FROM days JOIN visits USING (site) WHERE visit_day <= day
)"""

TRUE_CUMULATIVE_SITE_USERS = f"""
    SELECT site, day, sum(views)::BIGINT AS views_total, count(DISTINCT user_id) AS approx_all_total,
           count(DISTINCT user_id) FILTER (male) AS approx_male_total,
           count(DISTINCT user_id) FILTER (young) AS approx_age_18_34_total
    FROM {_CUMULATIVE_VISITS} GROUP BY ALL"""

TRUE_CUMULATIVE_SITE_OVERLAP = f"""
    SELECT site, day, count(*) FILTER (male AND young) AS exact_overlap_total,
           count(*) FILTER (male OR young) AS exact_union_total, exact_overlap_total AS approx_overlap_total
    FROM (SELECT site, day, user_id, bool_or(male) AS male, bool_or(young) AS young FROM {_CUMULATIVE_VISITS} GROUP BY ALL)
    GROUP BY site, day"""

TRUE_TRAILING_SITE_USERS = f"""
    SELECT site, day, coalesce(sum(views) FILTER (day - visit_day < 7), 0)::BIGINT AS views_7d,
           count(DISTINCT user_id) FILTER (day - visit_day < 7) AS approx_users_7d,
           count(DISTINCT user_id) FILTER (day - visit_day < 28) AS approx_users_28d
    FROM {_CUMULATIVE_VISITS} GROUP BY site, day"""

DAILY_SEGMENT_GROWTH = f"""
    WITH active AS (
        SELECT *, day = min(day) OVER (PARTITION BY segment, user_id) AS is_new
        FROM (
            SELECT DISTINCT segment, user_id, received_at::DATE AS day
            FROM {matching_rules_sql("page_views")} WHERE user_id IS NOT NULL
        )
    )
    SELECT segment, day, count(user_id) AS active_users, count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (NOT is_new) AS returning_users,
           sum(new_users) OVER (PARTITION BY segment ORDER BY day)::BIGINT AS total_users
    FROM (SELECT segment, day FROM segment_rules, {ARCHIVE_DAYS}) LEFT JOIN active USING (segment, day)
    GROUP BY segment, day"""

TRAILING_USERS = f"""
    WITH visits AS (
        SELECT DISTINCT segment, user_id, received_at::DATE AS visit_day
        FROM page_views JOIN {THREE_SEGMENTS} ON {IN_SEGMENT}
    )
    SELECT frame.segment, day, count(DISTINCT user_id) FILTER (visit_day = day) AS users_1d,
           count(DISTINCT user_id) FILTER (day - visit_day < 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
           users_1d / nullif(users_28d, 0) AS stickiness
    FROM (SELECT * FROM {THREE_SEGMENTS}, {ARCHIVE_DAYS}) frame
    LEFT JOIN visits ON visits.segment = frame.segment AND visit_day BETWEEN day - 27 AND day
    GROUP BY frame.segment, day"""

_WEEKLY_USERS = "(SELECT DISTINCT user_id, date_trunc('week', received_at)::DATE AS week FROM page_views)"

TRUE_WEEKLY_CHURN = f"""
    WITH active AS {_WEEKLY_USERS}, weeks AS (
        SELECT unnest(generate_series(min(week) + 7, max(week), INTERVAL 7 DAY))::DATE AS week_start FROM active
    )
    SELECT week_start, count(user_id) FILTER (this_week) AS approx_users,
           count(user_id) FILTER (this_week AND last_week) AS approx_kept,
           count(user_id) FILTER (NOT last_week) AS approx_gained, count(user_id) FILTER (NOT this_week) AS approx_lost
    FROM (
        SELECT week_start, user_id, bool_or(week = week_start) AS this_week, bool_or(week < week_start) AS last_week
        FROM weeks LEFT JOIN active ON week BETWEEN week_start - 7 AND week_start GROUP BY ALL
    ) GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH active AS {_WEEKLY_USERS}, joined AS (
        SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active WHERE user_id IS NOT NULL
    ), frame AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
               unnest(generate_series(cohort_week, (SELECT max(week) FROM active), INTERVAL 7 DAY))::DATE AS week
        FROM joined GROUP BY cohort_week
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users,
           count(user_id) AS active_users, active_users / cohort_users AS retention
    FROM frame LEFT JOIN joined USING (cohort_week, week) GROUP BY cohort_week, week, cohort_users"""

REACH_CURVES = f"""
    SELECT site, count(*) AS points, max(v)::BIGINT AS total_views, max(u) AS total_users,
           regr_intercept(ln(u), ln(v)) AS intercept, regr_slope(ln(u), ln(v)) AS slope,
           total_users * pow(2, slope) AS forecast_users
    FROM (
        SELECT site, day, sum(views) AS v, count(DISTINCT user_id) AS u
        FROM {_CUMULATIVE_VISITS} GROUP BY site, day HAVING max(visit_day) = day
    ) GROUP BY site HAVING points >= 3"""

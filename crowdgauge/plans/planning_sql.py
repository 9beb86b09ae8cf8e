"""DuckDB reference queries for the expected results of the `planning` jobs."""

from crowdgauge.plans.common_sql import ASSET_USERS

GREEDY_ASSET_PLAN = f"""
    WITH RECURSIVE audiences AS MATERIALIZED {ASSET_USERS},
    viewers AS MATERIALIZED (SELECT user_id, list(asset_id) AS viewed FROM audiences GROUP BY ALL),
    plan AS (
        SELECT 0 AS step, []::BIGINT[] AS picked, 0::BIGINT AS added_users
        UNION ALL
        SELECT step + 1, list_append(picked, asset_id), gain
        FROM (
            SELECT step, picked, asset_id, count(*) AS gain
            FROM (
                SELECT step, picked, unnest(viewed) AS asset_id FROM plan, viewers
                WHERE step < 10 AND NOT list_has_any(viewed, picked)
            ) GROUP BY ALL
        ) QUALIFY row_number() OVER (ORDER BY gain DESC, asset_id) = 1
    )
    SELECT step, picked[-1] AS asset_id, (SELECT count(*) FROM audiences WHERE asset_id = picked[-1]) AS asset_users,
           added_users, sum(added_users) OVER (ORDER BY step)::BIGINT AS total_users
    FROM plan WHERE step > 0"""

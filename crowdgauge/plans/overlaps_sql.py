"""DuckDB reference queries for the `overlaps` jobs. `TRUE_` queries give the exact values that a job estimates."""

from crowdgauge.plans.common_sql import ASSET_USERS, SITE_VIEWS, matching_rules_sql

SEGMENT_OVERLAP = f"""
    WITH members AS (SELECT DISTINCT segment, user_id FROM {matching_rules_sql("page_views")} WHERE user_id IS NOT NULL),
    sizes AS (
        SELECT segment, count(user_id) AS users FROM segment_rules LEFT JOIN members USING (segment) GROUP BY ALL
    ), shared AS (
        SELECT a.segment AS segment_a, b.segment AS segment_b, count(*) AS users
        FROM members a JOIN members b USING (user_id) GROUP BY ALL
    )
    SELECT a.segment AS segment_a, b.segment AS segment_b, a.users AS users_a, b.users AS users_b,
           coalesce(shared.users, 0) AS shared_users,
           shared_users / nullif(users_a + users_b - shared_users, 0) AS jaccard
    FROM sizes a JOIN sizes b ON a.segment < b.segment
    LEFT JOIN shared ON shared.segment_a = a.segment AND shared.segment_b = b.segment"""

TRUE_SEGMENT_OVERLAP = f"""
    SELECT segment_a, segment_b, users_a AS approx_a, users_b AS approx_b,
           users_a + users_b - shared_users AS approx_union, shared_users AS approx_overlap
    FROM ({SEGMENT_OVERLAP})"""

TRUE_THREE_WAY_OVERLAP = """
    WITH users AS (
        SELECT user_id, bool_or(gender = 'M') AS male, bool_or(age_band = '18-34') AS young,
               list(DISTINCT date_trunc('month', received_at)::DATE) AS months
        FROM page_views WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT month_start, count(*) FILTER (month_start IN months) AS approx_active,
           count(*) FILTER (month_start IN months OR male OR young) AS approx_union,
           count(*) FILTER (month_start IN months AND male AND young) AS approx_overlap
    FROM users, (SELECT DISTINCT unnest(months) AS month_start FROM users) GROUP BY month_start"""

_SITE_USERS = f"""(
    SELECT *, count(*) OVER (PARTITION BY site) AS users FROM (SELECT DISTINCT site, user_id FROM {SITE_VIEWS})
)"""

SITE_OVERLAP = f"""
    SELECT a.site AS site_a, b.site AS site_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
           shared_users / users_a AS share_of_a
    FROM {_SITE_USERS} a JOIN {_SITE_USERS} b USING (user_id) WHERE a.site != b.site GROUP BY 1, 2, 3, 4"""

EXCLUSIVE_REACH = f"""
    WITH visits AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS sites FROM {_SITE_USERS})
    SELECT site, users, count(*) FILTER (sites = 1) AS exclusive_users,
           (SELECT count(DISTINCT user_id) FROM visits other WHERE other.site != visits.site) AS reach_without
    FROM visits GROUP BY site, users"""

LIST_SITE_AFFINITY = f"""
    WITH visits AS {_SITE_USERS}, members AS (
        SELECT *, count(*) OVER (PARTITION BY list_name) AS list_viewers
        FROM (SELECT DISTINCT list_name, user_id FROM audience_lists SEMI JOIN visits USING (user_id))
    )
    SELECT list_name, site, list_viewers, users AS site_users, count(*) AS shared_users,
           (shared_users / site_users) / (list_viewers / (SELECT count(DISTINCT user_id) FROM visits)) AS affinity
    FROM members JOIN visits USING (user_id) GROUP BY 1, 2, 3, 4"""

_ASSET_PAIRS = f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY asset_id) AS users FROM {ASSET_USERS})
    SELECT a.asset_id, b.asset_id AS other_asset_id, count(*) AS shared_users,
           a.users + b.users - count(*) AS union_users
    FROM sized a JOIN sized b USING (user_id) WHERE a.asset_id != b.asset_id
    GROUP BY a.asset_id, b.asset_id, a.users, b.users
)"""

SIMILAR_ASSETS = f"""
    SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY jaccard DESC, other_asset_id)::INT AS place,
           other_asset_id, shared_users, jaccard
    FROM (SELECT *, shared_users / union_users AS jaccard FROM {_ASSET_PAIRS}) QUALIFY place <= 5"""

ASSET_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT * FROM {_ASSET_PAIRS} WHERE shared_users >= 5 AND 10 * shared_users >= union_users
    ), reachable AS (
        SELECT DISTINCT asset_id, asset_id AS reached FROM {ASSET_USERS}
        UNION
        SELECT reachable.asset_id, other_asset_id FROM reachable JOIN links ON links.asset_id = reached
    ), clusters AS (
        SELECT asset_id, min(reached) AS cluster_id, count(*) AS cluster_assets FROM reachable GROUP BY ALL
    )
    SELECT asset_id, cluster_id, cluster_assets, cluster_users FROM clusters JOIN (
        SELECT cluster_id, count(DISTINCT user_id) AS cluster_users
        FROM clusters JOIN {ASSET_USERS} USING (asset_id) GROUP BY ALL
    ) USING (cluster_id)"""

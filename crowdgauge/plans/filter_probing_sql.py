"""DuckDB reference queries for the expected results of the `filter_probing` jobs, assuming no false positives."""

from crowdgauge.plans.common_sql import ENRICHED_IDS

TRUE_TAGS = f"""
    SELECT topic, partition_no, msg_offset, user_key, user_id, gender IS NOT NULL AS in_male,
           age_band IS NOT NULL AS in_age_18_34
    FROM {ENRICHED_IDS}"""

TRUE_FLAGGED_VIEWS = f"""
    SELECT segment, topic, partition_no, msg_offset, user_key, user_id
    FROM (
        SELECT *, unnest(['male', 'age_18_34']) AS segment, unnest([in_male, in_age_18_34]) AS flag FROM ({TRUE_TAGS})
    ) WHERE flag"""

TRUE_MEMBER_VIEWS = """
    SELECT user_id, asset_id, received_at FROM page_views
    SEMI JOIN (SELECT user_id FROM user_profiles WHERE age_band = '18-34') USING (user_id)"""

TRUE_SHAREABLE_VIEWS = """
    SELECT user_id, asset_id, received_at FROM page_views
    ANTI JOIN (SELECT user_id FROM audience_lists WHERE list_name = 'opt_out') USING (user_id)"""

TRUE_LIST_REACH = """
    SELECT list_name, count(*) AS members, (SELECT count(DISTINCT user_id) FROM page_views) AS viewers,
           count(*) FILTER (user_id IN (SELECT user_id FROM page_views)) AS approx_reached
    FROM (SELECT DISTINCT list_name, user_id FROM audience_lists WHERE user_id IS NOT NULL) GROUP BY list_name"""

TRUE_NEW_USERS = """
    SELECT week_start, count(*) AS active_users, count(*) FILTER (is_new) AS approx_new_users
    FROM (
        SELECT week_start, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
        FROM (
            SELECT DISTINCT user_id, date_trunc('week', received_at)::DATE AS week_start
            FROM page_views WHERE user_id IS NOT NULL
        )
    ) GROUP BY week_start"""

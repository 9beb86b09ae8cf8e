"""DuckDB reference queries for the expected output of the `streams` jobs.

`TRUE_` queries return the exact values that a job estimates, or would report without Bloom filter false positives.
"""

from crowdgauge.plans.common_sql import (
    IN_SEGMENT,
    ENRICHED_IDS,
    SEGMENT_ROWS,
    THREE_SEGMENTS,
    TOPIC_VIEWS,
    TWO_SEGMENTS,
    VALID_IDS,
    VIEW_FIELDS,
    audience_totals_sql,
    exact_report_sql,
    standard_num_bits_sql,
)

_WITH_MALFORMED = """
    SELECT records, (SELECT count(*) FROM view_messages WHERE topic = 'site_views') - records AS malformed,
           * EXCLUDE (records)
    FROM ({})"""

TOPIC_TOTALS = _WITH_MALFORMED.format(audience_totals_sql(TOPIC_VIEWS, "exact"))

TRUE_TOPIC_TOTALS = _WITH_MALFORMED.format(audience_totals_sql(TOPIC_VIEWS, "approx"))

ENRICHED_ID_TOTALS = audience_totals_sql(ENRICHED_IDS, "exact")

TRUE_ENRICHED_ID_TOTALS = audience_totals_sql(ENRICHED_IDS, "approx")

TRUE_ASSET_TOTALS = audience_totals_sql(TOPIC_VIEWS, "approx", by="asset_id,")

_ARCHIVE_AND_TOPIC = f"""(
    SELECT user_id, age_band, gender FROM page_views UNION ALL SELECT user_id, age_band, gender FROM {TOPIC_VIEWS}
)"""

_BY_SEGMENT = """(
    SELECT unnest(['all', 'male', 'age_18_34', 'overlap']) AS segment,
           unnest([exact_all_total, exact_male_total, exact_age_18_34_total, exact_overlap_total]) AS users
    FROM ({})
)"""

WARM_START_TOTALS = f"""
    SELECT segment, archive.users AS archive_users, total.users AS total_users,
           total_users - archive_users AS added_users
    FROM {_BY_SEGMENT.format(audience_totals_sql("page_views", "exact"))} archive
    JOIN {_BY_SEGMENT.format(audience_totals_sql(_ARCHIVE_AND_TOPIC, "exact"))} total USING (segment)"""

RECONCILED_TOTALS = f"""
    SELECT segment, count(user_id) AS records, count(DISTINCT user_id) AS new_users, new_users AS total_users
    FROM {THREE_SEGMENTS} LEFT JOIN {TOPIC_VIEWS} ON {IN_SEGMENT} GROUP BY segment"""

LANDED_MESSAGES = """
    SELECT topic, partition_no, count(*) AS messages, count(*) - count(payload) AS null_payloads,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, max(received_at) AS last_received_at
    FROM view_messages WHERE topic IN ('site_views', 'app_views') GROUP BY ALL"""

VIEWS_PER_KEY = f"""
    SELECT user_key, count(*) AS views FROM {VIEW_FIELDS} WHERE topic = 'site_views' AND len(f) >= 2 GROUP BY ALL"""

TRUE_USERS_PER_SECOND = f"""
    SELECT date_trunc('second', received_at) AS period, count(*) AS records,
           count(DISTINCT user_id) AS approx_all_batch,
           count(DISTINCT user_id) FILTER (gender = 'M') AS approx_male_batch,
           count(DISTINCT user_id) FILTER (age_band = '18-34') AS approx_age_18_34_batch
    FROM {TOPIC_VIEWS} GROUP BY period"""

TRUE_SLIDING_USERS = f"""
    SELECT date_trunc('minute', received_at) - to_minutes(back) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS records, count(DISTINCT user_id) AS approx_users
    FROM {VALID_IDS}, range(5) steps(back) GROUP BY window_start"""

REPORT_PER_SECOND = exact_report_sql(TOPIC_VIEWS, "second")

USERS_PER_VIEWING_MINUTE = f"""
    SELECT date_trunc('minute', viewed_at) AS period, count(*) AS records, count(DISTINCT user_id) AS all_users,
           count(DISTINCT user_id) FILTER (gender = 'M') AS male_users,
           count(DISTINCT user_id) FILTER (age_band = '18-34') AS age_18_34_users
    FROM (SELECT *, try_strptime(ts_raw, '%Y%m%d %H%M%S') AS viewed_at FROM {TOPIC_VIEWS})
    WHERE strftime(viewed_at, '%Y%m%d %H%M%S') = ts_raw
      AND viewed_at BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 1 MINUTE
    GROUP BY period"""

FIRST_VIEWS = """
    SELECT user_id, received_at AS first_seen, asset_id AS first_asset_id FROM page_views WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, asset_id NULLS LAST) = 1"""

OVERLAP_ENTRIES = f"""
    SELECT user_id, min(received_at) FILTER (gender = 'M') AS first_male_at,
           min(received_at) FILTER (age_band = '18-34') AS first_age_18_34_at,
           greatest(first_male_at, first_age_18_34_at) AS entered_at
    FROM {TOPIC_VIEWS} GROUP BY user_id HAVING first_male_at IS NOT NULL AND first_age_18_34_at IS NOT NULL"""

TRUE_UPDATED_FILTERS = f"""
    SELECT segment, {standard_num_bits_sql("user_profiles")} AS num_bits, count(user_id) AS views,
           (SELECT count(*) FROM user_profiles) AS probed,
           count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM user_profiles)) AS hits
    FROM {TWO_SEGMENTS} LEFT JOIN page_views ON {IN_SEGMENT} GROUP BY segment"""

TRUE_USERS_PER_FILTER_VERSION = f"""
    WITH versions AS (
        SELECT DISTINCT delivered_on FROM segment_lines
    ), stated AS (
        SELECT user_key, delivered_on AS stated_on, bool_or(gender = 'M') AS male, bool_or(age_band = '18-34') AS young
        FROM {SEGMENT_ROWS} GROUP BY ALL
    ), visits AS (
        SELECT delivered_on, user_id::TEXT AS visitor, count(*) AS views
        FROM page_views ASOF JOIN versions ON received_at::DATE >= delivered_on WHERE user_id IS NOT NULL GROUP BY ALL
    ), tagged AS (
        SELECT * FROM visits ASOF LEFT JOIN stated ON visitor = user_key AND delivered_on >= stated_on
    ), firsts AS (
        SELECT min(delivered_on) AS seen, min(delivered_on) FILTER (male) AS as_male,
               min(delivered_on) FILTER (young) AS as_young
        FROM tagged GROUP BY visitor
    )
    SELECT delivered_on, coalesce(sum(views), 0)::BIGINT AS records, count(visitor) AS all_users,
           count(*) FILTER (male) AS male_users, count(*) FILTER (young) AS age_18_34_users,
           (SELECT count(*) FROM firsts WHERE seen <= delivered_on) AS all_total,
           (SELECT count(*) FROM firsts WHERE as_male <= delivered_on) AS male_total,
           (SELECT count(*) FROM firsts WHERE as_young <= delivered_on) AS age_18_34_total,
           (SELECT count(*) FROM firsts WHERE as_male <= delivered_on AND as_young <= delivered_on) AS overlap_total
    FROM versions LEFT JOIN tagged USING (delivered_on) GROUP BY delivered_on"""

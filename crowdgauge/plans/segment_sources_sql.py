"""DuckDB reference queries for the expected output of the `segment_sources` jobs."""

from crowdgauge.plans.common_sql import (
    IN_SEGMENT,
    SEGMENT_ROWS,
    TWO_SEGMENTS,
    VALID_IDS,
)

FILE_AUDIT = f"""
    WITH valid AS {SEGMENT_ROWS}, keys AS (
        SELECT file_name, user_key, count(*) AS lines, count(DISTINCT (age_band, gender)) AS claims,
               count(*) FILTER (
                   gender NOT IN ('M', 'F') OR age_band NOT IN ('12-17', '18-34', '35-49', '50-64', '65+')
               ) AS unknown_codes
        FROM valid GROUP BY ALL
    )
    SELECT file_name, total_lines, total_lines - coalesce(sum(lines), 0)::BIGINT AS malformed,
           coalesce(sum(lines) FILTER (NOT regexp_full_match(user_key, '0|-?[1-9][0-9]*')), 0)::BIGINT AS odd_key_lines,
           coalesce(sum(unknown_codes), 0)::BIGINT AS unknown_code_lines,
           count(user_key) AS distinct_keys, count(*) FILTER (claims > 1) AS conflicting_keys
    FROM (SELECT file_name, count(*) AS total_lines FROM segment_lines GROUP BY ALL) LEFT JOIN keys USING (file_name)
    GROUP BY file_name, total_lines"""

MATCH_RATE = f"""
    WITH listed AS {SEGMENT_ROWS}, judged AS (
        SELECT user_key,
               CASE WHEN user_key IN (SELECT user_key FROM listed) THEN 'matched'
                    WHEN user_id IN (SELECT key_number FROM listed) THEN 'other_spelling'
                    ELSE 'missing' END AS match_status
        FROM {VALID_IDS}
    )
    SELECT match_status, count(DISTINCT user_key) AS user_keys, count(user_key) AS views
    FROM (SELECT unnest(['matched', 'other_spelling', 'missing']) AS match_status)
    LEFT JOIN judged USING (match_status) GROUP BY ALL"""

DECLARED_VS_PROFILED = f"""
    WITH viewers AS (
        SELECT segment, user_id, coalesce(bool_or({IN_SEGMENT}), false) AS declared
        FROM page_views, {TWO_SEGMENTS} WHERE user_id IS NOT NULL GROUP BY ALL
    ), profiles AS (
        SELECT segment, user_id, coalesce({IN_SEGMENT}, false) AS profiled FROM user_profiles, {TWO_SEGMENTS}
    )
    SELECT segment,
           count(*) FILTER (declared AND profiled) AS in_both,
           count(*) FILTER (declared AND NOT profiled) AS declared_only,
           count(*) FILTER (NOT declared AND profiled) AS profile_only,
           count(*) FILTER (NOT declared AND NOT profiled) AS in_neither,
           count(*) FILTER (declared AND profiled IS NULL) AS no_profile_declared,
           count(*) FILTER (NOT declared AND profiled IS NULL) AS no_profile_other
    FROM {TWO_SEGMENTS} LEFT JOIN viewers USING (segment) LEFT JOIN profiles USING (segment, user_id) GROUP BY ALL"""

MEMBERSHIP_SPELLS = f"""
    WITH stated AS (
        SELECT segment, user_key, delivered_on, bool_or({IN_SEGMENT}) AS member
        FROM {SEGMENT_ROWS}, {TWO_SEGMENTS} GROUP BY ALL
    ), changes AS (
        SELECT * FROM stated
        QUALIFY member != lag(member, 1, false) OVER (PARTITION BY segment, user_key ORDER BY delivered_on)
    )
    SELECT segment, user_key, delivered_on AS joined_on,
           lead(delivered_on) OVER (PARTITION BY segment, user_key ORDER BY delivered_on) AS left_on
    FROM changes QUALIFY member"""

"""DuckDB reference queries for the expected results of the `records` jobs."""

from crowdgauge.plans.common_sql import (
    IN_SEGMENT,
    SEGMENT_ROWS,
    TOPIC_VIEWS,
    TWO_SEGMENTS,
    VALID_IDS,
    VALID_VIEWS,
    VIEW_FIELDS,
)

PAYLOADS = "SELECT payload FROM view_messages WHERE topic = 'site_views'"

TYPED_VIEWS = f"SELECT topic, partition_no, msg_offset, asset_id, user_id, age_band, gender, ts_raw FROM {VALID_VIEWS}"

MALFORMED_VIEWS = f"""
    SELECT topic, partition_no, msg_offset, payload,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(user_key, '[+-]?[0-9]+') THEN 'bad_user_id'
                WHEN user_id IS NULL THEN 'user_id_overflow' END AS reason
    FROM {VIEW_FIELDS} WHERE reason IS NOT NULL"""

TYPED_IDS = (
    f"SELECT topic, partition_no, msg_offset, user_key, user_id FROM {VALID_IDS}"
)

TYPED_SEGMENTS = (
    f"SELECT file_name, user_key AS user_id, age_band, gender FROM {SEGMENT_ROWS}"
)

SEGMENT_VIEWS = f"""
    SELECT segment, user_id, asset_id, received_at FROM page_views JOIN {TWO_SEGMENTS} ON {IN_SEGMENT}
    WHERE user_id IS NOT NULL"""

STREAMED_USER_IDS = f"SELECT user_id FROM {TOPIC_VIEWS}"

VIEW_LINES = r"""
    SELECT concat(asset_id, ';', user_id, ';', age_band, ';', gender, ';', strftime(viewed_at, '%Y%m%d %H%M%S')) AS line
    FROM page_views WHERE user_id IS NOT NULL AND NOT regexp_matches(concat(age_band, gender), '[;\r\n]')"""

SEGMENT_FILE_LINES = r"""
    SELECT concat(user_id, ',', age_band, ',', gender) AS line
    FROM user_profiles WHERE NOT regexp_matches(concat(age_band, gender), '[,\r\n]')"""

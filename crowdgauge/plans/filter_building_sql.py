"""DuckDB reference queries for the expected results of the `filter_building` jobs.

Queries prefixed with `TRUE_` give the results assuming no false positives.
"""

from crowdgauge.plans.common_sql import (
    IN_SEGMENT,
    SEGMENT_ROWS,
    TWO_SEGMENTS,
    matching_rules_sql,
    standard_num_bits_sql,
)

_PROVIDER_MEMBERS = (
    f"(SELECT * FROM {SEGMENT_ROWS} JOIN {TWO_SEGMENTS} ON {IN_SEGMENT})"
)

TRUE_PROVIDER_FILTERS = f"""
    SELECT segment, valid_lines, count(DISTINCT user_key) AS members, {standard_num_bits_sql("segment_lines")} AS num_bits,
           5 AS num_hashes,
           count(DISTINCT user_key) FILTER (
               user_key = key_number::TEXT AND key_number BETWEEN 0 AND valid_lines - 1
           ) AS hits
    FROM (SELECT *, (SELECT count(*) FROM {SEGMENT_ROWS}) AS valid_lines FROM {TWO_SEGMENTS})
    LEFT JOIN {_PROVIDER_MEMBERS} USING (segment) GROUP BY segment, valid_lines"""

RULE_FILTERS = f"""
    SELECT segment, (SELECT greatest(4096, (7298441 * count(*) + 999999) // 1000000) FROM user_profiles) AS num_bits,
           5 AS num_hashes, 1 AS seed, count(user_id) AS members
    FROM segment_rules LEFT JOIN {matching_rules_sql("user_profiles")} USING (segment) GROUP BY segment"""

TRUE_FILTER_AUDIT = f"""
    SELECT segment, num_bits, members, (SELECT count(DISTINCT user_id) FROM page_views) AS probed,
           count(user_id) AS probed_members, probed_members AS hits, 0 AS false_positives, 0 AS false_negatives
    FROM ({RULE_FILTERS})
    LEFT JOIN (SELECT * FROM {matching_rules_sql("user_profiles")} SEMI JOIN page_views USING (user_id)) USING (segment)
    GROUP BY segment, num_bits, members"""

TRUE_MERGED_FILTERS = f"""
    SELECT frame.segment, frame.delivered_on, count(DISTINCT user_key) AS members, members AS hits,
           0 AS differing_bits
    FROM (SELECT DISTINCT segment, delivered_on FROM segment_lines, {TWO_SEGMENTS}) frame
    LEFT JOIN {_PROVIDER_MEMBERS} m ON m.segment = frame.segment AND m.delivered_on <= frame.delivered_on
    GROUP BY frame.segment, frame.delivered_on"""

TRUE_REBUILT_FILTERS = f"""
    SELECT segment, count(DISTINCT user_key) AS ever_members,
           count(DISTINCT user_key) FILTER (delivered_on = latest) AS current_members,
           ever_members - current_members AS stale_members, 0 AS stale_hits, 0 AS false_negatives
    FROM {TWO_SEGMENTS}
    LEFT JOIN (SELECT *, max(delivered_on) OVER (PARTITION BY user_key) AS latest FROM {SEGMENT_ROWS}) ON {IN_SEGMENT}
    GROUP BY segment"""

# `set_bits` is the statistical expectation, not an exact count.
LIST_FILTER_SIZES = """
    SELECT list_name, count(DISTINCT user_id) AS members, ceil(-members * ln(0.03) / ln(2) ** 2)::BIGINT AS num_bits,
           round(num_bits / members * ln(2))::INT AS num_hashes,
           num_bits * (1 - exp(-num_hashes * members / num_bits)) AS set_bits, 0 AS false_negatives
    FROM audience_lists WHERE user_id IS NOT NULL GROUP BY list_name"""

PROFILE_MEMBERS = """
    SELECT count(*) FILTER (gender = 'M') AS male, count(*) FILTER (age_band = '18-34') AS age_18_34,
           count(*) FILTER (gender = 'M' OR age_band = '18-34') AS either
    FROM user_profiles"""

PORTABLE_WORDS = f"""
    WITH positions AS (
        SELECT DISTINCT segment,
               ('0x' || left(md5('1:' || i || ':' || user_id), 15))::BIGINT % {standard_num_bits_sql("user_profiles")} AS p
        FROM user_profiles JOIN {TWO_SEGMENTS} ON {IN_SEGMENT}, range(5) hashes(i)
    )
    SELECT segment, word_idx, sum(bit_value)::BIGINT AS word, {standard_num_bits_sql("user_profiles")} AS num_bits
    FROM (
        SELECT segment, p // 64 AS word_idx, if(p % 64 = 63, -1, 1) * (1::HUGEINT << (p % 64)) AS bit_value
        FROM positions
        UNION ALL SELECT segment, 0, 0 FROM {TWO_SEGMENTS}
    ) GROUP BY segment, word_idx"""

_LATEST_DELIVERY = "(SELECT max(delivered_on) FROM segment_lines)"

TRUE_MERGED_DELIVERY = f"""
    SELECT segment, {standard_num_bits_sql(f"segment_lines WHERE delivered_on < {_LATEST_DELIVERY}")} AS num_bits,
           count(*) FILTER (delivered) AS delivered_keys, count(*) FILTER (delivered AND known) AS already_accepted,
           count(*) FILTER (known) AS hits_before, count(user_key) AS hits_after
    FROM {TWO_SEGMENTS} LEFT JOIN (
        SELECT segment, user_key, max(delivered_on) = {_LATEST_DELIVERY} AS delivered,
               min(delivered_on) < {_LATEST_DELIVERY} AS known
        FROM {_PROVIDER_MEMBERS} GROUP BY segment, user_key
    ) USING (segment) GROUP BY segment"""

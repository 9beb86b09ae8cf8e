"""DuckDB subqueries shared by the reference queries of several jobs."""

_NUMBER = (
    "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS BIGINT) END"
)

_MESSAGE_FIELDS = f"""(
    SELECT *, f[1] AS asset_id, f[2] AS user_key, {_NUMBER.format("f[2]")} AS user_id,
           f[3] AS age_band, f[4] AS gender, f[5] AS ts_raw
    FROM (SELECT *, string_split(rtrim(payload, ';'), ';') AS f FROM {{table}})
)"""

VIEW_FIELDS = _MESSAGE_FIELDS.format(table="view_messages")

VALID_VIEWS = f"(SELECT * FROM {VIEW_FIELDS} WHERE len(f) >= 4 AND user_id IS NOT NULL)"

TOPIC_VIEWS = f"(SELECT * FROM {VALID_VIEWS} WHERE topic = 'site_views')"

VALID_IDS = f"""(
    SELECT topic, partition_no, msg_offset, received_at, user_key, user_id
    FROM {_MESSAGE_FIELDS.format(table="id_messages")} WHERE user_id IS NOT NULL
)"""

SEGMENT_ROWS = f"""(
    SELECT file_name, delivered_on, f[1] AS user_key, {_NUMBER.format("f[1]")} AS key_number,
           f[2] AS age_band, f[3] AS gender
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM segment_lines) WHERE len(f) >= 3
)"""

# Id-only views enriched with demographic codes from the segment files, joined on `user_key`.
ENRICHED_IDS = f"""(
    SELECT * FROM {VALID_IDS} LEFT JOIN (
        SELECT user_key, max(gender) FILTER (gender = 'M') AS gender,
               max(age_band) FILTER (age_band = '18-34') AS age_band
        FROM {SEGMENT_ROWS} GROUP BY user_key
    ) USING (user_key)
)"""

SITE_VIEWS = """(
    SELECT page_views.*, site, received_at::DATE AS day FROM page_views JOIN assets USING (asset_id)
    WHERE site IS NOT NULL AND user_id IS NOT NULL
)"""

ASSET_USERS = """(
    SELECT DISTINCT asset_id, user_id FROM page_views WHERE asset_id IS NOT NULL AND user_id IS NOT NULL
)"""

ARCHIVE_DAYS = """(
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM page_views
)"""

TWO_SEGMENTS = "(SELECT unnest(['male', 'age_18_34']) AS segment)"

THREE_SEGMENTS = "(SELECT unnest(['all', 'male', 'age_18_34']) AS segment)"

IN_SEGMENT = """(
    segment = 'all' OR segment = 'male' AND gender = 'M' OR segment = 'age_18_34' AND age_band = '18-34'
)"""


def matching_rules_sql(table: str) -> str:
    """Build a subquery that returns each table row once per matching rule, with that rule's `segment`."""
    return f"""(
        SELECT segment, t.* FROM {table} t JOIN segment_rules r
        ON (r.age_band IS NULL OR r.age_band = t.age_band) AND (r.gender IS NULL OR r.gender = t.gender)
    )"""


def standard_num_bits_sql(table: str) -> str:
    return (
        f"(SELECT 7298441 * greatest(1, ceil(count(*) / 1000000))::BIGINT FROM {table})"
    )


def audience_totals_sql(views: str, mode: str, by: str = "") -> str:
    """Build a query for record and lifetime user counts. `by` is empty or a column list with a trailing comma."""
    return f"""
        SELECT {by} coalesce(sum(views), 0)::BIGINT AS records, count(user_id) AS {mode}_all_total,
               count(user_id) FILTER (male) AS {mode}_male_total,
               count(user_id) FILTER (young) AS {mode}_age_18_34_total,
               count(user_id) FILTER (male AND young) AS {mode}_overlap_total
        FROM (
            SELECT {by} user_id, count(*) AS views, bool_or(gender = 'M') AS male,
                   bool_or(age_band = '18-34') AS young
            FROM {views} GROUP BY ALL
        ) GROUP BY ALL"""


def exact_report_sql(
    events: str,
    unit: str,
    a: tuple[str, str] = ("male", "gender = 'M'"),
    b: tuple[str, str] = ("age_18_34", "age_band = '18-34'"),
) -> str:
    """Build the exact report query per `unit` of `received_at`. Segments `a` and `b` are (name, condition) pairs."""
    return f"""
        WITH marked AS (
            SELECT date_trunc('{unit}', received_at)::TIMESTAMP AS period, user_id, {a[1]} AS a, {b[1]} AS b
            FROM {events}
        ), periods AS (
            SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 {unit})) AS period FROM marked
        ), batches AS (
            SELECT period, count(*) AS records, count(DISTINCT user_id) AS in_all,
                   count(DISTINCT user_id) FILTER (a) AS in_a, count(DISTINCT user_id) FILTER (b) AS in_b
            FROM marked GROUP BY period
        ), firsts AS (
            SELECT min(period) AS first_all, min(period) FILTER (a) AS first_a, min(period) FILTER (b) AS first_b
            FROM marked WHERE user_id IS NOT NULL GROUP BY user_id
        )
        SELECT period, coalesce(records, 0) AS records,
               coalesce(in_all, 0) AS exact_all_batch,
               (SELECT count(*) FROM firsts WHERE first_all <= period) AS exact_all_total,
               coalesce(in_a, 0) AS exact_{a[0]}_batch,
               (SELECT count(*) FROM firsts WHERE first_a <= period) AS exact_{a[0]}_total,
               coalesce(in_b, 0) AS exact_{b[0]}_batch,
               (SELECT count(*) FROM firsts WHERE first_b <= period) AS exact_{b[0]}_total,
               (SELECT count(*) FROM firsts WHERE first_a <= period AND first_b <= period) AS exact_overlap_total
        FROM periods LEFT JOIN batches USING (period)"""

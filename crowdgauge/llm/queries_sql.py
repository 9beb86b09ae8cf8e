"""DuckDB reference SQL giving the expected results of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           text_sha256
    FROM (
        SELECT doc_id, sha256(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ) AS text_sha256
        FROM documents
    ) WINDOW same AS (PARTITION BY text_sha256)"""

REPEATED_PASSAGES = r"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
    ), passages AS (
        SELECT *, if(count(*) OVER fifty = 50, md5(string_agg(word, ' ') OVER fifty), NULL) AS passage
        FROM words WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ), judged AS (
        SELECT doc_id, word, place, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS later FROM passages)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

REPEATED_LINES = r"""
    WITH lines AS (
        SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents WHERE text != '')
    ), removed AS (
        SELECT doc_id, number, true AS gone
        FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
        WHERE content != ''
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    )
    SELECT doc_id, count(line) AS n_lines, count(gone) AS n_lines_removed,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id"""

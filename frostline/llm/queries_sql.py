"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS solid
        FROM documents
    )
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY solid ORDER BY code_points DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY solid) AS group_size, doc_id = keep_id AS kept, sha256(solid) AS text_sha256
    FROM normalised
"""

REPEATED_LINES_SQL = r"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
    keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
        FROM lines
    ),
    condemned AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
    ),
    judged AS (SELECT keyed.*, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN condemned USING (line_key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

"""Independent DuckDB SQL reference implementations of the queries with exact results."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[first:first + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS first FROM item_words WHERE len(words) > 0)
), passages AS (
    SELECT doc_id, first, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS first
        FROM document_words, (SELECT DISTINCT width FROM windows)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

COMMON_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, place, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), common AS (
    SELECT line_key, true AS dropped FROM lines WHERE line_key <> '' GROUP BY 1 HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

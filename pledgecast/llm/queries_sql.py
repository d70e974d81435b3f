"""DuckDB SQL equivalents of the boilerplate removal and benchmark overlap queries."""

DOCUMENTS_WITHOUT_SHARED_LINES = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT DISTINCT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
shared AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY ALL HAVING count(DISTINCT source) >= 10
),
rejoined AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared.content IS NULL), '')
            AS text,
        count(shared.content) AS n_removed
    FROM lines LEFT JOIN shared ON lines.content = shared.content
    GROUP BY doc_id
)
SELECT
    doc_id, rejoined.text, lang, source, length(rejoined.text) AS n_chars,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rejoined USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, size, array_to_string(words[first : first + size - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM worded WHERE doc_id IS NULL AND size > 0),
        unnest(range(1, len(words) - size + 2)) AS places (first)
),
phrases AS (
    SELECT doc_id, first, size, array_to_string(following[1:size], ' ') AS phrase
    FROM (
        SELECT doc_id, first, list(word) OVER (
            PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS following
        FROM (
            SELECT DISTINCT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
            FROM worded
            WHERE doc_id IS NOT NULL
        )
    ), (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM phrases JOIN windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

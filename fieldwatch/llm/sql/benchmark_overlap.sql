WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT
        kind,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
),
windows AS (
    SELECT
        kind,
        id,
        width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS passage
    FROM worded
    JOIN widths ON kind = 'document' OR width = least(len(words), 10)
),
hits AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows AS d
    JOIN windows AS i USING (passage)
    WHERE d.kind = 'document' AND i.kind = 'item'
),
totals AS (
    SELECT
        doc_id,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM worded
LEFT JOIN totals ON id = totals.doc_id
WHERE kind = 'document'

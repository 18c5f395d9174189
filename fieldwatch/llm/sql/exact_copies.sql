WITH bare AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare_text
    FROM documents
),
grouped AS (
    SELECT
        *,
        first_value(doc_id) OVER (PARTITION BY bare_text ORDER BY n_points DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY bare_text) AS group_size
    FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bare_text) AS text_sha256
FROM grouped

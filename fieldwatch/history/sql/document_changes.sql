WITH old_rows AS (
    SELECT doc_id, title, body_text, tags FROM research_docs WHERE source_id <> ''
), new_rows AS (
    SELECT doc_id, title, body_text, tags FROM {{build_documents}} WHERE source_id <> ''
), differing AS (
    SELECT doc_id FROM (FROM old_rows EXCEPT FROM new_rows)
    UNION
    SELECT doc_id FROM (FROM new_rows EXCEPT FROM old_rows)
)
SELECT doc_id,
       CASE WHEN n_old IS NULL THEN 'added' WHEN n_new IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       coalesce(n_old, 0) AS n_old_rows, coalesce(n_new, 0) AS n_new_rows
FROM differing
LEFT JOIN (SELECT doc_id, count(*) AS n_old FROM old_rows GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_new FROM new_rows GROUP BY doc_id) USING (doc_id)

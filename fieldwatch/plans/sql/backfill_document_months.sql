WITH sides AS (
    SELECT source, doc_id, ingested_at, false AS rebuilt FROM research_docs
    UNION ALL
    SELECT source, doc_id, ingested_at, true FROM {{build_documents}}
)
SELECT source, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month_start, rebuilt,
       count(*) AS n_rows, count(DISTINCT doc_id) AS n_doc_ids
FROM sides
WHERE rebuilt = (month_start BETWEEN '2025-04-01' AND '2025-06-01')
GROUP BY ALL

WITH counts AS (
    SELECT source, date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month_start, tag,
           count(DISTINCT doc_id) AS n_docs
    FROM (SELECT *, unnest(tags) AS tag FROM research_docs)
    WHERE source_id <> '' AND published_at IS NOT NULL AND tag <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *,
           (row_number() OVER (PARTITION BY source, month_start ORDER BY n_docs DESC, tag))::INT
               AS place
    FROM counts
)
SELECT r.source, r.month_start, r.place, r.tag, r.n_docs,
       e.place AS previous_place, coalesce(e.n_docs, 0) AS previous_n_docs
FROM ranked AS r
LEFT JOIN ranked AS e
  ON e.source = r.source AND e.tag = r.tag AND e.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.place <= 10

-- The documents that each weekly brief cites, without their quotes.
WITH candidates AS (
    SELECT topic, week_start, source, doc_id, count(DISTINCT keyword) AS n_keywords,
           max(stars) AS stars
    FROM {{topic_mentions}}
    WHERE source_id <> '' AND published_at IS NOT NULL
    GROUP BY ALL
)
SELECT topic, week_start, source,
       (row_number() OVER (PARTITION BY topic, week_start, source
                           ORDER BY n_keywords DESC, stars DESC NULLS LAST, doc_id))::INT AS place,
       doc_id, n_keywords, stars
FROM candidates
QUALIFY place <= 3

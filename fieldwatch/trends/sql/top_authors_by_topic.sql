WITH output AS (
    SELECT topic, author, count(DISTINCT regexp_replace(source_id, 'v[0-9]+$', '')) AS n_papers,
           max(published_at) AS last_published
    FROM (SELECT *, trim(unnest(authors), ' ') AS author FROM {{topic_mentions}})
    WHERE source = 'arxiv' AND source_id <> '' AND author <> ''
    GROUP BY ALL
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY n_papers DESC, author))::INT AS place,
       author, n_papers, last_published
FROM output
QUALIFY place <= 10

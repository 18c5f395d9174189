WITH appearances AS (
    SELECT DISTINCT topic, trim(unnest(authors), ' ') AS author,
           date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM (SELECT source, authors, published_at, topic FROM {{topic_mentions}}
          UNION ALL
          SELECT source, authors, published_at, NULL FROM research_docs)
    WHERE source = 'arxiv' AND published_at IS NOT NULL
), classified AS (
    SELECT a.topic, a.month_start, a.author, count(e.author) = 0 AS is_beginner,
           count(*) FILTER (e.topic = a.topic) > 0 AS is_returning
    FROM appearances AS a
    LEFT JOIN appearances AS e ON e.author = a.author AND e.month_start < a.month_start
    WHERE a.topic IS NOT NULL AND a.author <> ''
    GROUP BY ALL
)
SELECT topic, month_start, count(*) AS n_authors, count(*) FILTER (is_returning) AS n_returning,
       count(*) FILTER (is_beginner) AS n_beginners,
       n_authors - n_returning - n_beginners AS n_switchers
FROM classified
GROUP BY topic, month_start

WITH weekly AS (
    SELECT keyword, week_start, count(DISTINCT doc_id) AS n_docs
    FROM {{topic_mentions}}
    WHERE source_id <> '' AND published_at IS NOT NULL
    GROUP BY ALL
), bursts AS (
    SELECT w.keyword, w.week_start, w.n_docs, coalesce(sum(e.n_docs), 0) / 8 AS baseline
    FROM weekly AS w
    LEFT JOIN weekly AS e ON e.keyword = w.keyword AND w.week_start - e.week_start BETWEEN 7 AND 56
    GROUP BY ALL
    HAVING w.n_docs >= 3 AND w.n_docs >= 2 * baseline
), marked AS (
    SELECT *, lag(week_start) OVER (PARTITION BY keyword ORDER BY week_start)
                  IS DISTINCT FROM week_start - 7 AS opens
    FROM bursts
)
SELECT * EXCLUDE (opens),
       max(week_start) FILTER (opens) OVER (PARTITION BY keyword ORDER BY week_start) AS burst_start
FROM marked

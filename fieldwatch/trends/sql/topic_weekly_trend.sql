WITH dated AS (
    SELECT source, doc_id, date_trunc('week', published_at AT TIME ZONE 'UTC')::DATE AS week_start
    FROM research_docs
    WHERE source_id <> '' AND published_at IS NOT NULL
), weeks AS (
    SELECT list(DISTINCT source) AS sources,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM dated
), grid AS (
    SELECT unnest((SELECT list(DISTINCT topic) FROM topic_terms)) AS topic, *
    FROM (SELECT unnest(sources) AS source, week_start FROM weeks)
), filled AS (
    SELECT topic, source, week_start, coalesce(own.n, 0) AS n_docs, coalesce(total.n, 0) AS n_all
    FROM grid
    LEFT JOIN (SELECT source, week_start, count(DISTINCT doc_id) AS n FROM dated GROUP BY ALL)
        AS total USING (source, week_start)
    LEFT JOIN (SELECT topic, source, week_start, count(DISTINCT doc_id) AS n
               FROM {{topic_mentions}} WHERE source_id <> '' GROUP BY ALL)
        AS own USING (topic, source, week_start)
)
SELECT *, n_docs / nullif(n_all, 0) AS share,
       sum(n_docs) OVER (PARTITION BY topic, source ORDER BY week_start ROWS 3 PRECEDING) / 4
           AS mean_4_weeks
FROM filled

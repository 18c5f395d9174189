WITH edition AS (
    SELECT date_trunc('week', max(ingested_at))::DATE - 7 AS week_start FROM research_docs
),
citations AS (
    SELECT source, topic, week_start, list(doc_id ORDER BY place) AS cited
    FROM {{brief_citations}}
    GROUP BY ALL
)
SELECT source, topic, n_recent, n_prior, momentum, place, week_start,
       coalesce(n_docs, 0) AS n_docs, share, coalesce(cited, []) AS cited
FROM (SELECT *, (FROM edition) AS week_start FROM {{topic_momentum}})
LEFT JOIN {{topic_weekly_trend}} USING (source, topic, week_start)
LEFT JOIN citations USING (source, topic, week_start)

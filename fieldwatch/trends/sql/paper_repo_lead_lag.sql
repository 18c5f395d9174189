WITH grid AS (
    SELECT topic,
           (SELECT date_trunc('week', max(ingested_at) AT TIME ZONE 'UTC')::DATE FROM research_docs)
               - 7 * unnest(generate_series(1, 52))::INT AS week_start
    FROM (SELECT DISTINCT topic FROM topic_terms)
), series AS (
    SELECT topic, week_start,
           count(DISTINCT doc_id) FILTER (source = 'arxiv') AS papers,
           count(DISTINCT doc_id) FILTER (source = 'github') AS repos
    FROM grid
    LEFT JOIN (FROM {{topic_mentions}} WHERE source_id <> '') USING (topic, week_start)
    GROUP BY ALL
)
SELECT p.topic, ((r.week_start - p.week_start) // 7)::INT AS lag_weeks, count(*) AS n_pairs,
       CASE WHEN min(p.papers) = max(p.papers) OR min(r.repos) = max(r.repos) THEN NULL
            WHEN abs(corr(p.papers, r.repos)) <= 1e-9 THEN 0
            ELSE corr(p.papers, r.repos) END AS correlation
FROM series AS p
JOIN series AS r ON r.topic = p.topic AND abs(r.week_start - p.week_start) <= 56
GROUP BY ALL

WITH documents AS (
    SELECT doc_id, date_trunc('quarter', min(published_at) AT TIME ZONE 'UTC')::DATE
               AS quarter_start
    FROM research_docs
    WHERE source_id <> '' AND published_at IS NOT NULL
    GROUP BY doc_id
), tagged AS (
    SELECT *, count(*) OVER (PARTITION BY quarter_start, topic) AS n
    FROM (SELECT *, count(*) OVER (PARTITION BY quarter_start) AS n_all FROM documents)
    JOIN (SELECT DISTINCT doc_id, topic FROM {{topic_mentions}} WHERE published_at IS NOT NULL)
        USING (doc_id)
)
SELECT a.quarter_start, a.topic AS topic_a, b.topic AS topic_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b, count(*) * a.n_all / (a.n * b.n) AS lift
FROM tagged AS a
JOIN tagged AS b ON a.doc_id = b.doc_id AND a.topic < b.topic
GROUP BY a.quarter_start, a.topic, b.topic, a.n, b.n, a.n_all

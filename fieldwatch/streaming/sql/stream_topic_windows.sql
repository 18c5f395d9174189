WITH placed AS (
    SELECT topic, source, doc_id,
           floor(epoch(published_at) / 86400) - unnest(range(7)) AS first_day
    FROM {{topic_mentions}}
    WHERE source_id <> '' AND published_at IS NOT NULL
)
SELECT topic, source, to_timestamp(first_day * 86400) AS window_start,
       to_timestamp((first_day + 7) * 86400) AS window_end, count(DISTINCT doc_id) AS n_docs
FROM placed
GROUP BY ALL

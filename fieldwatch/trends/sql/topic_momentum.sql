WITH aged AS (
    SELECT *, (epoch_us((SELECT max(ingested_at) FROM research_docs)) - epoch_us(published_at))
                  / 86400e6 AS days
    FROM (SELECT source, source_id, doc_id, published_at, topic FROM {{topic_mentions}}
          UNION ALL
          SELECT source, source_id, doc_id, published_at, NULL FROM research_docs)
), counts AS (
    SELECT source, topic,
           count(DISTINCT doc_id) FILTER (source_id <> '' AND days >= 0 AND days < 28) AS recent,
           count(DISTINCT doc_id) FILTER (source_id <> '' AND days >= 28 AND days < 56) AS earlier
    FROM aged
    GROUP BY ALL
), grid AS (
    SELECT source, unnest((SELECT list(DISTINCT topic) FROM topic_terms)) AS topic,
           recent AS all_recent, earlier AS all_earlier
    FROM counts
    WHERE counts.topic IS NULL
), scored AS (
    SELECT source, topic, coalesce(recent, 0) AS n_recent, coalesce(earlier, 0) AS n_prior,
           ((n_recent + 1) * (all_earlier + 1)) / ((n_prior + 1) * (all_recent + 1)) AS momentum
    FROM grid
    LEFT JOIN counts USING (source, topic)
)
SELECT *, (row_number() OVER (PARTITION BY source ORDER BY momentum DESC, topic))::INT AS place
FROM scored

WITH papers AS (
    SELECT regexp_replace(source_id, 'v[0-9]+$', '') AS paper_id, min(published_at) AS published_at
    FROM research_docs
    WHERE source = 'arxiv' AND source_id <> '' AND published_at IS NOT NULL
    GROUP BY ALL
), uses AS (
    SELECT DISTINCT regexp_replace(source_id, 'v[0-9]+$', '') AS paper_id, phrase
    FROM {{phrase_occurrences}}
    WHERE source = 'arxiv' AND source_id <> '' AND published_at IS NOT NULL
), ordered AS (
    SELECT paper_id,
           rank() OVER (PARTITION BY phrase ORDER BY published_at) = 1 AS is_new,
           rank() OVER (PARTITION BY phrase ORDER BY published_at DESC) - 1 AS n_later
    FROM uses JOIN papers USING (paper_id)
)
SELECT paper_id, published_at,
       count(is_new) AS n_phrases,
       count(*) FILTER (is_new) AS n_new,
       n_new / nullif(n_phrases, 0) AS novelty,
       count(*) FILTER (is_new AND n_later > 0) AS n_taken_up,
       coalesce(sum(n_later) FILTER (is_new), 0)::BIGINT AS n_reuses
FROM papers LEFT JOIN ordered USING (paper_id)
GROUP BY paper_id, published_at

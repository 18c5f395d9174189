WITH links AS (
    SELECT paper_id, repo_id, min(published_ts) AS published_ts
    FROM {{abstract_links}}
    WHERE published_ts IS NOT NULL
    GROUP BY ALL
)
SELECT paper_id, repo_id, published_ts,
       arg_max(stars, ingested_at) FILTER (ingested_at <= published_ts) AS stars_before,
       arg_max(stars, ingested_at) FILTER (ingested_at > published_ts) AS stars_after,
       stars_after - stars_before AS gain
FROM links
LEFT JOIN {{star_readings}} ON id = repo_id AND ingested_at <= published_ts + INTERVAL 672 HOUR
GROUP BY paper_id, repo_id, published_ts

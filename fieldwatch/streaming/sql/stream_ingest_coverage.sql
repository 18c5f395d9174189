WITH runs AS (
    SELECT source, ingested_at, count(*) AS n,
           lag(ingested_at) OVER (PARTITION BY source ORDER BY ingested_at) AS previous
    FROM (SELECT source, ingested_at FROM raw_papers
          UNION ALL
          SELECT source, ingested_at FROM raw_repos)
    GROUP BY source, ingested_at
), marked AS (
    SELECT *, max(previous) FILTER (ingested_at > previous + INTERVAL 24 HOUR)
                  OVER (PARTITION BY source ORDER BY ingested_at) AS silent_since
    FROM runs
)
SELECT source, min(ingested_at) AS first_at, max(ingested_at) AS last_at, sum(n)::BIGINT AS n_rows,
       silent_since
FROM marked
GROUP BY source, silent_since

WITH fetched AS (
    SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
           ingested_at = min(ingested_at) OVER (PARTITION BY source, id) AS is_first
    FROM (SELECT source, id, ingested_at FROM raw_papers
          UNION ALL
          SELECT source, id, ingested_at FROM raw_repos)
    WHERE id <> ''
), days AS (
    SELECT source, fetch_date, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_runs,
           count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (is_first) AS n_new_ids
    FROM fetched
    GROUP BY ALL
)
SELECT *, (sum(n_new_ids) OVER (PARTITION BY source ORDER BY fetch_date))::BIGINT AS n_ids_so_far
FROM days

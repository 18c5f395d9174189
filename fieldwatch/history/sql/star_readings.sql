-- Each repository's greatest star count in each run.
SELECT id, ingested_at, max(stargazers_count) AS stars
FROM raw_repos
WHERE id <> '' AND stargazers_count IS NOT NULL
GROUP BY id, ingested_at

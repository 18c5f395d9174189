SELECT DISTINCT ON (id)
       id, full_name, description, language, topics,
       stargazers_count, forks_count, open_issues_count, updated_at_ts,
       min(ingested_at) OVER repo AS first_seen, max(ingested_at) OVER repo AS last_seen,
       count(DISTINCT ingested_at) OVER repo AS n_runs
FROM raw_repos
WHERE id <> ''
WINDOW repo AS (PARTITION BY id)
ORDER BY updated_at_ts DESC NULLS LAST, ingested_at DESC, full_name DESC NULLS LAST,
         description DESC NULLS LAST, language DESC NULLS LAST,
         [coalesce('+' || x, '') FOR x IN topics] DESC NULLS LAST, stargazers_count DESC NULLS LAST,
         forks_count DESC NULLS LAST, open_issues_count DESC NULLS LAST

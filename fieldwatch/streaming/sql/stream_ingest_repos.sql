SELECT DISTINCT * EXCLUDE (ingested_at)
FROM {{repo_raw_table}}

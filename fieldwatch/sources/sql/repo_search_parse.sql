SELECT * EXCLUDE (created_at_ts, updated_at_ts, ingested_at)
FROM {{repo_raw_table}}

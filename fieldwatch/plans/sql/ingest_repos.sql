SELECT *
FROM {{repo_raw_table}}

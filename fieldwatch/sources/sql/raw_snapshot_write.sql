SELECT *
FROM raw_repos

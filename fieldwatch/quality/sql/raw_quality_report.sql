WITH counts AS (
    SELECT 'arxiv' AS source, count(*) AS n_rows,
           count(*) FILTER (id NOT LIKE '%abs/_%') AS no_id,
           count(*) FILTER (trim(concat(title, abstract), ' ') = '') AS no_text,
           count(*) FILTER (concat(published) = '' OR concat(updated) = '') AS missing_date,
           count(*) FILTER (published <> '' AND published_ts IS NULL
                            OR updated <> '' AND updated_ts IS NULL) AS unparsed_date,
           count(*) FILTER (greatest(published_ts, updated_ts) > ingested_at) AS future_date,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_papers)) AS extra_copy
    FROM raw_papers
    UNION ALL
    SELECT 'github' AS source, count(*) AS n_rows,
           count(*) FILTER (id = '') AS no_id,
           count(*) FILTER (trim(concat(repo_name, description), ' ') = '') AS no_text,
           count(*) FILTER (concat(created_at) = '' OR concat(updated_at) = '') AS missing_date,
           count(*) FILTER (created_at <> '' AND created_at_ts IS NULL
                            OR updated_at <> '' AND updated_at_ts IS NULL) AS unparsed_date,
           count(*) FILTER (greatest(created_at_ts, updated_at_ts) > ingested_at) AS future_date,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_repos)) AS extra_copy
    FROM raw_repos
)
SELECT source, check_name, n_rows, n_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME check_name VALUE n_failed)

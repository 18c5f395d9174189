WITH fields AS (
    SELECT 'github' AS source,
           coalesce(item ->> 'id', '') AS id,
           if(json_exists(item, '$.name'), item ->> 'name', '') AS repo_name,
           if(json_exists(item, '$.full_name'), item ->> 'full_name', '') AS full_name,
           if(json_exists(item, '$.description'), item ->> 'description', '') AS description,
           if(json_exists(item, '$.html_url'), item ->> 'html_url', '') AS html_url,
           if(json_exists(item, '$.language'), item ->> 'language', '') AS language,
           if(json_exists(item, '$.stargazers_count'), (item ->> 'stargazers_count')::BIGINT, 0)
               AS stargazers_count,
           if(json_exists(item, '$.forks_count'), (item ->> 'forks_count')::BIGINT, 0)
               AS forks_count,
           if(json_exists(item, '$.open_issues_count'), (item ->> 'open_issues_count')::BIGINT, 0)
               AS open_issues_count,
           if(json_exists(item, '$.created_at'), item ->> 'created_at', '') AS created_at,
           if(json_exists(item, '$.updated_at'), item ->> 'updated_at', '') AS updated_at,
           if(json_exists(item, '$.topics'), (item -> 'topics')::VARCHAR[], []) AS topics,
           fetched_at
    FROM {{repo_items}}
)
SELECT * EXCLUDE (fetched_at),
       try_cast(created_at AS TIMESTAMPTZ) AS created_at_ts,
       try_cast(updated_at AS TIMESTAMPTZ) AS updated_at_ts,
       fetched_at AS ingested_at
FROM fields

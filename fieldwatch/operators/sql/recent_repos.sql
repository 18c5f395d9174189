WITH hits AS (
    SELECT DISTINCT ON (id) id, full_name, updated_at_ts
    FROM {{repo_search}}
    WHERE id <> ''
    ORDER BY updated_at_ts DESC NULLS LAST, full_name DESC NULLS LAST
)
SELECT (row_number() OVER (ORDER BY updated_at_ts DESC NULLS LAST, id))::INT AS place, *
FROM hits
QUALIFY place <= 30

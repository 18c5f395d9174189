WITH hits AS (
    SELECT DISTINCT ON (id) id, title, published_ts
    FROM {{paper_search}}
    WHERE id <> ''
    ORDER BY published_ts DESC NULLS LAST, title DESC NULLS LAST
)
SELECT (row_number() OVER (ORDER BY published_ts DESC NULLS LAST, id))::INT AS place, *
FROM hits
QUALIFY place <= 25

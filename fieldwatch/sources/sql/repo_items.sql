-- Every element of `items` in the well-formed search responses.
WITH pages AS (
    SELECT payload_id, fetched_at,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.items[*]') AS items
    FROM repo_pages
)
SELECT payload_id, fetched_at, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
FROM pages

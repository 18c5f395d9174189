SELECT * REPLACE (
    nullif(trim(title, ' '), '') AS title,
    nullif(trim(body_text, ' '), '') AS body_text
)
FROM {{union_sources}}

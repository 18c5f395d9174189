SELECT *
FROM {{ai_filter}}

SELECT *
FROM {{text_normalize}}
WHERE title IS NOT NULL OR body_text IS NOT NULL

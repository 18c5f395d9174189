SELECT *
FROM {{drop_empty_documents}}

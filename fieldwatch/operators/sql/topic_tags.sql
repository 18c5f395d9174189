SELECT doc_id, topic_tags
FROM {{tag_documents}}

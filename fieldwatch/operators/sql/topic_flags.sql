SELECT * EXCLUDE (analysis_text, topic_tags)
FROM {{tag_documents}}

SELECT * EXCLUDE (search_text, analysis_text)
FROM {{document_texts}}
SEMI JOIN topic_terms ON contains(search_text, lower(keyword))

SELECT * EXCLUDE (search_text, analysis_text)
FROM {{document_texts}}
SEMI JOIN {{subset_keywords}} ON list_name = 'focus' AND contains(search_text, keyword)

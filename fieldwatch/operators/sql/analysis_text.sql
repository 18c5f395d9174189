SELECT doc_id, analysis_text
FROM {{document_texts}}

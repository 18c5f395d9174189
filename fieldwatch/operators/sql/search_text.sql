SELECT doc_id, search_text
FROM {{document_texts}}

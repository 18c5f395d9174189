SELECT source, doc_id, title
FROM research_docs
ORDER BY source, doc_id, title NULLS FIRST
LIMIT 5

SELECT topic AS subset, source, doc_id, title, ingested_at
FROM {{document_texts}}
JOIN (SELECT topic, list(lower(keyword)) AS keywords FROM topic_terms GROUP BY topic)
  ON list_bool_or([contains(search_text, k) FOR k IN keywords])

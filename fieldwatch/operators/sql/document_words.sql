-- The distinct words of all titles and bodies of each document.
SELECT DISTINCT doc_id, source,
       unnest(regexp_extract_all(lower(concat(title, ' ', body_text)), '[\p{L}\p{N}_]+')) AS word
FROM research_docs
WHERE source_id <> ''

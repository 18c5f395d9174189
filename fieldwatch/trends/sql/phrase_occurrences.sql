-- Every two consecutive words of every title and body.
WITH fields AS (
    SELECT source, source_id, doc_id, published_at,
           regexp_extract_all(lower(unnest([title, body_text])), '[\p{L}\p{N}_]+') AS words
    FROM research_docs
)
SELECT * EXCLUDE (words), unnest(words[:-2]) || ' ' || unnest(words[2:]) AS phrase
FROM fields
WHERE len(words) > 1

WITH split AS (
    SELECT *,
           lower(concat_ws(' ', repo_name, description, list_aggregate(topics, 'string_agg', ' ')))
               AS text,
           regexp_extract_all(text, '[\p{L}\p{N}_]+') AS words
    FROM raw_repos
)
SELECT id, full_name, description, topics, updated_at_ts, ingested_at
FROM split
WHERE list_has_all(words, ['llm', 'evaluation'])
   OR list_has_all(words, ['ai', 'safety'])
   OR list_has_all(words, ['ai', 'agents'])

-- One row per document row and entry of the team's vocabulary that it mentions.
-- With all other characters in brackets, a whole word lies between a closing and an opening one.
WITH texts AS MATERIALIZED (
    SELECT *, '⟧' || regexp_replace(analysis_text, '[^\p{L}\p{N}_]', '⟦\0⟧', 'g') || '⟦' AS marked
    FROM {{document_texts}}
), keywords AS MATERIALIZED (
    SELECT topic, lower(keyword) AS keyword,
           '⟧' || regexp_replace(lower(keyword), '[^\p{L}\p{N}_]', '⟦\0⟧', 'g') || '⟦' AS marked
    FROM topic_terms
)
SELECT d.* EXCLUDE (marked), k.topic, k.keyword,
       date_trunc('week', d.published_at AT TIME ZONE 'UTC')::DATE AS week_start
FROM texts AS d
JOIN keywords AS k ON contains(d.marked, k.marked)

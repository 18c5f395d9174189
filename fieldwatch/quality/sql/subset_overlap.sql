WITH texts AS (
    SELECT *, lower(concat(title, ' ', body_text, ' ', list_aggregate(tags, 'string_agg', ' ')))
               AS text
    FROM {{tag_documents}}
), flagged AS (
    SELECT source,
           'ai' IN (SELECT list_name FROM {{subset_keywords}} WHERE contains(text, keyword))
               AS in_ai,
           'focus' IN (SELECT list_name FROM {{subset_keywords}} WHERE contains(text, keyword))
               AS in_focus,
           is_llm_eval, is_ai_safety, is_agents
    FROM texts
)
SELECT *, count(*) AS n_rows
FROM flagged
GROUP BY ALL

WITH texts AS (
    SELECT source,
           lower(concat(title, ' ', body_text, ' ', list_aggregate(tags, 'string_agg', ' ')))
               AS text
    FROM {{drop_empty_documents}}
), flagged AS (
    SELECT source,
           EXISTS (FROM {{subset_keywords}} WHERE list_name = 'focus' AND contains(text, keyword))
               AS in_focus
    FROM texts
)
SELECT source, count(*) AS n_clean, count(*) FILTER (in_focus) AS n_focus
FROM flagged
GROUP BY source

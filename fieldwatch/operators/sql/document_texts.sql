-- The documents with the two texts in which keywords are sought.
SELECT *,
       lower(concat(title, ' ', body_text, ' ', list_aggregate(tags, 'string_agg', ' ')))
           AS search_text,
       lower(concat(title, ' ', body_text, ' ', source)) AS analysis_text
FROM research_docs

WITH mentions AS (
    SELECT DISTINCT analysis_text, topic, keyword FROM {{topic_mentions}}
), keywords AS (
    SELECT analysis_text, list(DISTINCT keyword ORDER BY keyword) AS found
    FROM mentions
    GROUP BY analysis_text
), topics AS (
    SELECT analysis_text, list(topic ORDER BY first_term) AS found
    FROM (SELECT DISTINCT analysis_text, topic FROM mentions)
    JOIN (SELECT topic, min(term_id) AS first_term FROM topic_terms GROUP BY topic) USING (topic)
    GROUP BY analysis_text
)
SELECT source, doc_id, title, ingested_at,
       coalesce(topics.found, []) AS topic_tags, coalesce(keywords.found, []) AS matched_keywords
FROM {{document_texts}}
LEFT JOIN topics USING (analysis_text)
LEFT JOIN keywords USING (analysis_text)

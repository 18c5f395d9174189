WITH built_in AS (
    SELECT doc_id, unnest(topic_tags) AS topic FROM {{tag_documents}} WHERE source_id <> ''
), team AS (
    SELECT doc_id, topic FROM {{topic_mentions}} WHERE source_id <> ''
)
SELECT *, 'gained' AS change_kind FROM (FROM team EXCEPT FROM built_in)
UNION ALL
SELECT *, 'lost' FROM (FROM built_in EXCEPT FROM team)

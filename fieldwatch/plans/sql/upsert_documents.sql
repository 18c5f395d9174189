WITH sides AS (
    SELECT *, true AS is_stored FROM research_docs
    UNION ALL
    SELECT *, false FROM {{build_documents}}
), winners AS (
    SELECT DISTINCT ON (doc_id) *
    FROM sides
    WHERE source_id <> ''
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC, source DESC, source_id DESC,
             title DESC NULLS LAST, body_text DESC NULLS LAST,
             [coalesce('+' || x, '') FOR x IN authors] DESC NULLS LAST,
             [coalesce('+' || x, '') FOR x IN tags] DESC NULLS LAST,
             url DESC NULLS LAST, published_at DESC NULLS LAST, language DESC NULLS LAST,
             stars DESC NULLS LAST, is_stored DESC
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN doc_id NOT IN (SELECT doc_id FROM research_docs WHERE source_id <> '')
            THEN 'inserted'
            WHEN is_stored THEN 'kept'
            ELSE 'updated' END AS outcome
FROM winners

WITH entries AS (
    SELECT *, regexp_replace(source_id, 'v[0-9]{1,9}$', '') AS paper_id,
           if(paper_id = source_id, '1', substr(source_id, length(paper_id) + 2))::INT AS version
    FROM {{paper_documents}}
    WHERE source_id <> ''
)
SELECT paper_id, count(DISTINCT version) AS n_versions, max(version) AS latest_version,
       first(title ORDER BY version DESC, ingested_at DESC, title DESC) AS title,
       min(published_at) AS first_published, max(updated_at) AS last_updated,
       count(DISTINCT nullif(body_text, '')) AS n_abstracts
FROM entries
GROUP BY paper_id

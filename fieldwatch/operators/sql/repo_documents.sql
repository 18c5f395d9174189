SELECT source, id AS source_id, 'github:' || id AS doc_id,
       repo_name AS title, description AS body_text, NULL::VARCHAR[] AS authors, topics AS tags,
       html_url AS url, created_at_ts AS published_at, updated_at_ts AS updated_at,
       language, stargazers_count AS stars, ingested_at
FROM raw_repos

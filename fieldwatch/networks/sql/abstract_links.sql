-- The paper rows and repository rows where a piece of the abstract is the repository's URL.
WITH pieces AS (
    SELECT id, published_ts, ingested_at,
           rtrim(unnest(regexp_split_to_array(lower(abstract), '[\t-\r\x85\p{Z}]+')), '.,)/') AS url
    FROM raw_papers
)
SELECT p.id AS paper_id, r.id AS repo_id, p.url, p.published_ts,
       p.ingested_at AS paper_seen, r.ingested_at AS repo_seen
FROM pieces AS p
JOIN raw_repos AS r ON p.url = lower(r.html_url)
WHERE p.id <> '' AND r.id <> '' AND p.url <> ''

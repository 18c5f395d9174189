WITH pieces AS (
    SELECT DISTINCT id AS repo_id,
           rtrim(unnest(regexp_split_to_array(lower(description), '[\t-\r\x85\p{Z}]+')), '.,)/')
               AS url
    FROM raw_repos
), addresses AS (
    SELECT DISTINCT id AS paper_id, lower(unnest([id, regexp_replace(id, 'v[0-9]+$', '')])) AS url
    FROM raw_papers
), backward AS (
    SELECT DISTINCT paper_id, repo_id, true AS found
    FROM pieces
    JOIN addresses USING (url)
    WHERE repo_id <> '' AND url <> ''
), forward AS (
    SELECT DISTINCT paper_id, repo_id, true AS found FROM {{abstract_links}}
)
SELECT paper_id, repo_id, coalesce(forward.found, false) AS in_abstract,
       coalesce(backward.found, false) AS in_description
FROM forward
FULL JOIN backward USING (paper_id, repo_id)

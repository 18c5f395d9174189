WITH repos AS (
    SELECT DISTINCT ON (id)
           lower(split_part(full_name, '/', 1)) AS owner, full_name, language,
           coalesce(stargazers_count, 0) AS stars
    FROM raw_repos
    WHERE id <> '' AND contains(full_name, '/')
    ORDER BY updated_at_ts DESC NULLS LAST, ingested_at DESC, stars DESC, full_name DESC,
             language DESC NULLS LAST
)
SELECT owner, count(*) AS n_repos, sum(stars)::BIGINT AS total_stars,
       first(full_name ORDER BY stars DESC, full_name) AS top_repo,
       first(language ORDER BY uses DESC, language) FILTER (language <> '') AS main_language
FROM (SELECT *, count(*) OVER (PARTITION BY owner, language) AS uses FROM repos)
GROUP BY owner

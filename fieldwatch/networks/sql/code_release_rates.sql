WITH papers AS (
    SELECT regexp_replace(id, 'v[0-9]+$', '') AS paper,
           coalesce(min(nullif(categories[1], '')), '') AS category,
           (min(published_ts) AT TIME ZONE 'UTC')::DATE AS published_on
    FROM raw_papers
    WHERE id <> '' AND published_ts IS NOT NULL
    GROUP BY 1
), releases AS (
    SELECT regexp_replace(paper_id, 'v[0-9]+$', '') AS paper,
           (min(created_at_ts) AT TIME ZONE 'UTC')::DATE AS created_on
    FROM {{paper_code_links}} AS links
    JOIN raw_repos ON raw_repos.id = links.repo_id
    GROUP BY 1
)
SELECT category, date_trunc('quarter', published_on)::DATE AS quarter_start, count(*) AS n_papers,
       count(releases.paper) AS n_with_code, n_with_code / n_papers AS code_share,
       median(created_on - published_on) AS median_days_to_code
FROM papers
LEFT JOIN releases ON papers.paper = releases.paper
GROUP BY 1, 2

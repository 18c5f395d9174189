SELECT DISTINCT paper_id, repo_id, url
FROM {{abstract_links}}
WHERE abs((paper_seen AT TIME ZONE 'UTC')::DATE - (repo_seen AT TIME ZONE 'UTC')::DATE) <= 7

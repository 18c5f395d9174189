SELECT payload_id, fetched_at, payload
FROM repo_pages

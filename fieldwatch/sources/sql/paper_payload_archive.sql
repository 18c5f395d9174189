SELECT payload_id, fetched_at, payload
FROM paper_feeds

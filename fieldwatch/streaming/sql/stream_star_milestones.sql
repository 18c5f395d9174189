SELECT id, milestone, min(ingested_at) FILTER (stars >= milestone) AS reached_at,
       arg_min(stars, ingested_at) FILTER (stars >= milestone) AS stars,
       min(ingested_at) < reached_at AS seen_below
FROM (SELECT *, unnest([10, 100, 1000, 10000])::BIGINT AS milestone FROM {{star_readings}})
GROUP BY id, milestone
HAVING reached_at IS NOT NULL

WITH readings AS (
    SELECT *, ingested_at > (SELECT max(ingested_at) FROM raw_repos) - INTERVAL 672 HOUR AS recent
    FROM {{star_readings}}
), gains AS (
    SELECT id,
           coalesce(arg_max(stars, ingested_at) FILTER (NOT recent), arg_min(stars, ingested_at))
               AS stars_then,
           arg_max(stars, ingested_at) AS stars_now, stars_now - stars_then AS gain
    FROM readings
    GROUP BY id
    HAVING bool_or(recent) AND gain > 0
), names AS (
    SELECT id, first(full_name ORDER BY ingested_at DESC, full_name DESC) AS full_name
    FROM raw_repos
    WHERE full_name <> ''
    GROUP BY id
)
SELECT (row_number() OVER (ORDER BY gain DESC, id))::INT AS place,
       id, full_name, stars_then, stars_now, gain
FROM gains
LEFT JOIN names USING (id)
QUALIFY place <= 50

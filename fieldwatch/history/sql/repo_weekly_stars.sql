WITH seen_weeks AS (
    SELECT id, date_trunc('week', ingested_at AT TIME ZONE 'UTC')::TIMESTAMP AS week,
           arg_max(stars, ingested_at) AS stars
    FROM {{star_readings}}
    GROUP BY ALL
), weeks AS (
    SELECT id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week
    FROM seen_weeks
    GROUP BY id
)
SELECT w.id, w.week::DATE AS week_start, s.stars, s.week = w.week AS seen,
       s.stars - lag(s.stars) OVER (PARTITION BY w.id ORDER BY w.week) AS gain
FROM weeks AS w
ASOF JOIN seen_weeks AS s ON w.id = s.id AND w.week >= s.week

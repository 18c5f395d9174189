WITH paces AS (
    SELECT id, week_start, stars, stars - lag(stars) OVER weeks AS gain,
           ((week_start - lag(week_start) OVER weeks) // 7)::INT AS n_weeks,
           (lag(week_start) OVER weeks - first(week_start) OVER weeks) // 7 AS n_earlier_weeks,
           lag(stars) OVER weeks - first(stars) OVER weeks AS earlier_gain
    FROM (SELECT id, week_start, stars FROM {{repo_weekly_stars}} WHERE seen)
    WINDOW weeks AS (PARTITION BY id ORDER BY week_start)
)
SELECT id, week_start, stars, n_weeks, gain, n_weeks * earlier_gain / n_earlier_weeks AS usual_gain
FROM paces
WHERE n_earlier_weeks >= 4 AND gain >= 20 AND gain >= 3 * usual_gain

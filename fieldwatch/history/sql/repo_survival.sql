WITH lifetimes AS (
    SELECT coalesce(first(language ORDER BY updated_at_ts DESC, ingested_at DESC,
                          language DESC NULLS LAST), '') AS language,
           (epoch_us(min(updated_at_ts)) - epoch_us(min(created_at_ts))) // 604800000000
               AS first_age,
           (epoch_us(max(updated_at_ts)) - epoch_us(min(created_at_ts))) // 604800000000
               AS last_age,
           max(updated_at_ts) <= (SELECT max(ingested_at) FROM raw_repos) - INTERVAL 2160 HOUR
               AS went_quiet
    FROM raw_repos
    WHERE id <> '' AND created_at_ts <= updated_at_ts
    GROUP BY id
), losses AS (
    SELECT language, last_age::INT AS age_weeks, count(*) AS n_abandoned
    FROM lifetimes
    WHERE went_quiet
    GROUP BY ALL
), steps AS (
    SELECT language, age_weeks, count(*) AS n_watched, n_abandoned
    FROM losses
    JOIN lifetimes USING (language)
    WHERE age_weeks BETWEEN first_age AND last_age
    GROUP BY ALL
)
SELECT *, product(1 - n_abandoned / n_watched) OVER (PARTITION BY language ORDER BY age_weeks)
              AS survival
FROM steps

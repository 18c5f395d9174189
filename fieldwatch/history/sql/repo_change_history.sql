WITH states AS (
    SELECT DISTINCT ON (id, updated_at_ts)
           id, full_name, description, language, topics, updated_at_ts AS valid_from,
           json_array(full_name, description, language, topics)::VARCHAR AS state
    FROM raw_repos
    WHERE id <> '' AND updated_at_ts IS NOT NULL
    ORDER BY ingested_at DESC, full_name DESC NULLS LAST, description DESC NULLS LAST,
             language DESC NULLS LAST, [coalesce('+' || x, '') FOR x IN topics] DESC NULLS LAST
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, (row_number() OVER history)::INT AS period_no, full_name, description, language, topics,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY valid_from)

WITH aged AS (
    SELECT *, (epoch_us((SELECT max(ingested_at) FROM research_docs)) - epoch_us(published_at))
                  / 86400e6 AS days
    FROM {{phrase_occurrences}}
    WHERE source_id <> ''
), counts AS (
    SELECT phrase,
           count(DISTINCT doc_id) FILTER (days >= 0 AND days < 28) AS n_recent,
           count(DISTINCT doc_id) FILTER (days >= 28) AS n_earlier,
           n_recent / (n_earlier + 10) AS score
    FROM aged
    GROUP BY phrase
    HAVING n_recent >= 2
)
SELECT (row_number() OVER (ORDER BY score DESC, phrase))::INT AS place, *
FROM counts
QUALIFY place <= 100

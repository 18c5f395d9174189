WITH words AS (
    SELECT word, count(DISTINCT doc_id) AS n_docs, unnest(list(DISTINCT doc_id)) AS doc_id
    FROM {{document_words}}
    GROUP BY word
), own_words AS (
    SELECT topic, unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+')) AS word
    FROM topic_terms
), candidates AS (
    SELECT topic, word, count(*) AS n_topic_docs, n_docs, count(*) / (n_docs + 10) AS score
    FROM words
    JOIN (SELECT DISTINCT doc_id, topic FROM {{topic_mentions}} WHERE source_id <> '')
        USING (doc_id)
    ANTI JOIN own_words USING (topic, word)
    GROUP BY topic, word, n_docs
    HAVING count(*) >= 3
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY score DESC, word))::INT AS place,
       word, n_topic_docs, n_docs, score
FROM candidates
QUALIFY place <= 20

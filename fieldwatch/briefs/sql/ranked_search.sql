WITH texts AS (
    SELECT DISTINCT ON (doc_id) doc_id, concat(title, ' ', body_text) AS text,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS words
    FROM research_docs
    WHERE source_id <> ''
    ORDER BY ingested_at DESC, text DESC
), corpus AS (
    SELECT doc_id, words, len(words) / avg(len(words)) OVER () AS size, count(*) OVER () AS n
    FROM texts
), postings AS (
    SELECT doc_id, word, size, n, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT doc_id, size, n, unnest(words) AS word FROM corpus)
    GROUP BY doc_id, word, size, n
), questions AS (
    SELECT DISTINCT search_id,
           unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]+')) AS word
    FROM saved_searches
), scores AS (
    SELECT search_id, doc_id,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size)))
               AS score
    FROM postings
    JOIN questions USING (word)
    GROUP BY ALL
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id))::INT
           AS place,
       doc_id, score
FROM scores
QUALIFY place <= 10

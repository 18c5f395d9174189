-- With all other characters in brackets, a whole word lies between a closing and an opening one.
WITH records AS (
    SELECT 'arxiv' AS source, id, published_ts AS row_time, categories,
           list_concat([title, abstract], authors, categories) AS fields
    FROM raw_papers
    UNION ALL
    SELECT 'github', id, updated_at_ts, [], list_concat([repo_name, description], topics)
    FROM raw_repos
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, source, id, row_time, categories,
           lower(list_aggregate(fields, 'string_agg', ' ')) AS text,
           '⟧' || regexp_replace(text, '[^\p{L}\p{N}_]', '⟦\0⟧', 'g') || '⟦' AS marked_text
    FROM records
    WHERE id <> ''
), groups AS (
    SELECT DISTINCT search_id, source, unnest(string_split(search_query, ' OR ')) AS term_group
    FROM saved_searches
), terms AS (
    SELECT *, lower(regexp_replace(term, '^all:', '')) AS word,
           '⟧' || regexp_replace(word, '[^\p{L}\p{N}_]', '⟦\0⟧', 'g') || '⟦' AS marked_word,
           count(*) OVER (PARTITION BY search_id, term_group) AS n_terms
    FROM (SELECT *, unnest(regexp_extract_all(term_group, '[^ ]+')) AS term FROM groups)
), matches AS (
    SELECT search_id, id, row_time
    FROM texts
    JOIN terms USING (source)
    WHERE CASE WHEN starts_with(term, 'cat:') THEN list_contains(categories, substr(term, 5))
               ELSE contains(marked_text, marked_word) END
    GROUP BY search_id, term_group, n_terms, row_no, id, row_time
    HAVING count(*) = n_terms
), hits AS (
    SELECT search_id, id, max(row_time) AS sort_time FROM matches GROUP BY ALL
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY sort_time DESC NULLS LAST, id))::INT
           AS place,
       id, sort_time
FROM hits
JOIN saved_searches USING (search_id)
QUALIFY place <= coalesce(max_results, if(source = 'arxiv', 25, 30))

WITH hits AS (
    SELECT list_name, keyword, row_no,
           regexp_matches(search_text, '(^|[^\p{L}\p{N}_])' || keyword || '($|[^\p{L}\p{N}_])')
               AS is_whole,
           count(*) OVER (PARTITION BY list_name, row_no) = 1 AS is_sole
    FROM (SELECT row_number() OVER () AS row_no, search_text FROM {{document_texts}})
    JOIN {{subset_keywords}} ON contains(search_text, keyword)
)
SELECT list_name, keyword, count(row_no) AS n_substring,
       count(*) FILTER (is_whole) AS n_whole_word, count(*) FILTER (is_sole) AS n_sole
FROM {{subset_keywords}}
LEFT JOIN hits USING (list_name, keyword)
GROUP BY ALL

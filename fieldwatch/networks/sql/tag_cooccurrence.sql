WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY source, tag) AS n,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS n_tagged
    FROM (SELECT DISTINCT source, doc_id, unnest(tags) AS tag
          FROM research_docs WHERE source_id <> '')
    WHERE tag <> ''
)
SELECT a.source, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * a.n_tagged / (a.n * b.n) AS lift
FROM tagged AS a
JOIN tagged AS b ON a.source = b.source AND a.doc_id = b.doc_id AND a.tag < b.tag
GROUP BY a.source, a.tag, b.tag, a.n, b.n, a.n_tagged
HAVING count(*) >= 3

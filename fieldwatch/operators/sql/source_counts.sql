SELECT source, count(*) AS n_rows
FROM research_docs
GROUP BY source

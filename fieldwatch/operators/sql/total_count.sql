SELECT count(*) AS n_rows
FROM research_docs

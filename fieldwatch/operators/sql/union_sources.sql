SELECT * FROM {{paper_documents}}
UNION ALL
SELECT * FROM {{repo_documents}}

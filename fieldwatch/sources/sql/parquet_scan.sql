SELECT *
FROM research_docs

SELECT id, if(contains(id, 'abs/'), substr(id, strpos(id, 'abs/') + 4), '') AS source_id
FROM raw_papers

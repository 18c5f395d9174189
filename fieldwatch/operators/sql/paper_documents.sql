SELECT source,
       if(contains(id, 'abs/'), substr(id, strpos(id, 'abs/') + 4), '') AS source_id,
       'arxiv:' || source_id AS doc_id,
       title, abstract AS body_text, authors, categories AS tags, id AS url,
       published_ts AS published_at, updated_ts AS updated_at,
       NULL::VARCHAR AS language, NULL::BIGINT AS stars, ingested_at
FROM raw_papers

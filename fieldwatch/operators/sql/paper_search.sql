SELECT id, title, authors, categories, published_ts, ingested_at
FROM raw_papers
WHERE list_has_any(categories, ['cs.AI', 'cs.LG'])
   OR list_bool_or([
          regexp_matches(lower(field),
                         '(^|[^\p{L}\p{N}_])(safety|evaluation|agent)($|[^\p{L}\p{N}_])')
          FOR field IN list_concat([title, abstract], authors, categories)
      ])

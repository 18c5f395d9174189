WITH entries AS (
    SELECT *, regexp_replace(source_id, 'v[0-9]{1,9}$', '') AS paper_id,
           if(paper_id = source_id, '1', substr(source_id, length(paper_id) + 2))::INT AS version,
           coalesce(tags[1], '') AS category,
           list_sort(list_distinct([trim(name, ' ') FOR name IN authors IF trim(name, ' ') <> '']))
               AS people
    FROM {{paper_documents}}
    WHERE source_id <> ''
), versions AS (
    SELECT *
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY paper_id, version
        ORDER BY ingested_at DESC, updated_at DESC NULLS LAST, title DESC, body_text DESC,
                 category DESC, people DESC
    ) = 1
)
SELECT later.paper_id, later.version, earlier.version AS previous_version,
       later.updated_at AS revised_at, later.title <> earlier.title AS title_changed,
       later.body_text <> earlier.body_text AS abstract_changed,
       later.category <> earlier.category AS category_changed,
       [name FOR name IN later.people IF name NOT IN earlier.people] AS authors_added,
       [name FOR name IN earlier.people IF name NOT IN later.people] AS authors_removed
FROM versions AS later
ASOF JOIN versions AS earlier
    ON later.paper_id = earlier.paper_id AND later.version > earlier.version

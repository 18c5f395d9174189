WITH marked AS (
    SELECT *, date_trunc('month', ingested_at)::DATE AS month,
           lower(concat(title, ' ', body_text, ' ', list_aggregate(tags, 'string_agg', ' '))) AS text
    FROM {{tag_documents}}
    WHERE source_id <> ''
), batches AS (
    SELECT month AS batch_start, row_number() OVER (ORDER BY month) AS number
    FROM marked
    GROUP BY month
), winners AS (
    SELECT DISTINCT ON (number, doc_id) *
    FROM batches JOIN marked ON month <= batch_start
    ORDER BY updated_at DESC NULLS LAST, ingested_at DESC, source DESC, source_id DESC,
             title DESC NULLS LAST, body_text DESC NULLS LAST,
             [coalesce('+' || x, '') FOR x IN authors] DESC NULLS LAST,
             [coalesce('+' || x, '') FOR x IN tags] DESC NULLS LAST,
             url DESC NULLS LAST, published_at DESC NULLS LAST, language DESC NULLS LAST,
             stars DESC NULLS LAST
), names AS (
    SELECT unnest(['documents', 'ai', 'focus', 'tagged']) AS table_name
), members AS (
    SELECT number, table_name, doc_id,
           json_array(source, source_id, title, body_text, authors, tags, url, published_at,
                      updated_at, language, stars, ingested_at)::TEXT AS content
    FROM winners, names
    WHERE table_name = 'documents'
       OR table_name = 'tagged' AND len(topic_tags) > 0
       OR EXISTS (FROM {{subset_keywords}} WHERE list_name = table_name AND contains(text, keyword))
), compared AS (
    SELECT *
    FROM members
    FULL JOIN (SELECT number + 1 AS number, table_name, doc_id, content AS earlier FROM members)
        USING (number, table_name, doc_id)
)
SELECT batch_start, table_name,
       count(content) FILTER (earlier IS NULL) AS n_added,
       count(earlier) FILTER (content IS NULL) AS n_removed,
       count(*) FILTER (content <> earlier) AS n_changed,
       count(content) AS n_rows
FROM (FROM batches, names) LEFT JOIN compared USING (number, table_name)
GROUP BY ALL

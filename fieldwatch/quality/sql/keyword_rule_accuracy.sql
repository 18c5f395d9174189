WITH verdicts AS (
    SELECT DISTINCT ON (doc_id, topic) doc_id, topic, relevant
    FROM doc_reviews
    WHERE relevant IS NOT NULL
      AND doc_id IN (SELECT doc_id FROM research_docs WHERE source_id <> '')
    ORDER BY reviewed_at DESC, review_id DESC
), compared AS (
    SELECT topic, relevant, coalesce(found, false) AS tagged
    FROM verdicts
    LEFT JOIN (SELECT DISTINCT doc_id, topic, true AS found FROM {{topic_mentions}})
        USING (doc_id, topic)
)
SELECT topic,
       count(*) FILTER (tagged AND relevant) AS n_true_pos,
       count(*) FILTER (tagged AND NOT relevant) AS n_false_pos,
       count(*) FILTER (NOT tagged AND relevant) AS n_false_neg,
       count(*) FILTER (NOT tagged AND NOT relevant) AS n_true_neg,
       n_true_pos / nullif(n_true_pos + n_false_pos, 0) AS tag_precision,
       n_true_pos / nullif(n_true_pos + n_false_neg, 0) AS tag_recall
FROM compared
GROUP BY topic

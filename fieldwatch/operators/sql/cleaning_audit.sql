SELECT source,
       count(*) AS n_before,
       count(coalesce(title, body_text)) AS n_after,
       n_before - n_after AS n_dropped,
       n_after - count(title) AS n_no_title,
       n_after - count(body_text) AS n_no_body
FROM {{text_normalize}}
GROUP BY source

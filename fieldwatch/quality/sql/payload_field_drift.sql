SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS n_items, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{repo_items}}, LATERAL json_each(item) AS member
WHERE json_type(item) = 'OBJECT'
GROUP BY ALL

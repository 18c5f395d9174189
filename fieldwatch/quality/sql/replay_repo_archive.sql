SELECT payload_id, item_no, fetched_at, coalesce(item ->> '$.id', '') AS id,
       item ->> '$.owner.login' AS owner_login, item ->> '$.owner.type' AS owner_type,
       item ->> '$.license.key' AS license_key,
       (item ->> '$.fork')::BOOLEAN AS is_fork, (item ->> '$.archived')::BOOLEAN AS is_archived
FROM {{repo_items}}

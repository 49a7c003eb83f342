SELECT
    lower(user_name) AS login,
    u.id AS user_id,
    directory_id,
    u.active,
    email_address,
    count(*) OVER (PARTITION BY login) - 1 AS shadowed
FROM tracker_users u
JOIN tracker_catalog d ON d.id = directory_id
WHERE d.source_table = 'cwd_directory' AND d.active = 1 AND user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login ORDER BY directory_position NULLS LAST, u.id) = 1

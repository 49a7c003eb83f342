SELECT
    user_name, active, email_address,
    (SELECT directory_position FROM tracker_catalog d
     WHERE source_table = 'cwd_directory' AND d.id = directory_id AND d.active = 1)
        AS directory_position
FROM tracker_users
ORDER BY directory_position NULLS LAST, user_name NULLS LAST, id

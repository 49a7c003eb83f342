SELECT
    id AS user_id,
    username,
    directory_id,
    CASE WHEN is_deleted THEN 'deleted' ELSE 'disabled' END AS reason,
    CASE WHEN is_deleted THEN coalesce(deleted, changed) ELSE changed END AS since,
    manager
FROM tracker_users
JOIN account_mirror ON lower(username) = lower(user_name)
WHERE active = 1 AND (is_deleted OR NOT is_active)

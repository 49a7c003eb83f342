SELECT
    u.id AS user_id,
    user_name,
    epoch_ms(max(try_cast(attribute_value AS BIGINT)))::DATE AS last_login,
    (DATE '2024-03-30' - last_login)::INTEGER AS idle_days
FROM tracker_users u
LEFT JOIN tracker_user_attributes a
    ON a.user_id = u.id
    AND attribute_name IN ('login.lastLoginMillis', 'login.previousLoginMillis')
    AND regexp_full_match(attribute_value, '[0-9]{1,13}')
WHERE active = 1
GROUP BY u.id, user_name
HAVING idle_days IS NULL OR idle_days > 90

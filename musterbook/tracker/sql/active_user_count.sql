SELECT 'users_active' AS metric, count(*) AS value
FROM tracker_user_attributes
WHERE attribute_name = 'login.previousLoginMillis' AND user_id IN (SELECT id FROM tracker_users)

SELECT
    username, name, mail, title, department, company, office, country, manager, created,
    coalesce(deleted, changed) AS left_on,
    EXISTS (SELECT 1 FROM tracker_users WHERE user_name = username) AS in_tracker
FROM account_mirror
WHERE is_deleted

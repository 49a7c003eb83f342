WITH mirror AS (SELECT * FROM account_mirror)
SELECT username, mirror.manager AS oldmanager, resolved.manager AS newmanager
FROM mirror
JOIN {{mirror_with_managers}} resolved USING (username)
WHERE mirror.manager <> resolved.manager

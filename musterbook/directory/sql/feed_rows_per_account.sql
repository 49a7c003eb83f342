SELECT coalesce(attrs['sAMAccountName'], entry_key) AS username, count(*) AS delivered
FROM directory_feed
WHERE username <> ''
GROUP BY ALL

WITH staged AS (
    SELECT
        coalesce(attrs['sAMAccountName'], entry_key) AS username,
        attrs['userAccountControl'] AS control
    FROM directory_snapshot
)
SELECT 'duplicate_key' AS rule, username, count(*) AS n
FROM staged WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL
SELECT 'null_username', username, count(*) FROM staged WHERE username IS NULL GROUP BY username
UNION ALL
SELECT 'null_control', username, count(*) FROM staged WHERE control IS NULL GROUP BY username

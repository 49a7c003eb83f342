WITH RECURSIVE accounts AS (
    SELECT username, manager, is_deleted, (NOT is_deleted AND is_active) IS TRUE AS working
    FROM account_mirror
), unmanaged AS (
    SELECT username, manager
    FROM accounts
    WHERE NOT is_deleted AND manager IS NOT NULL
      AND manager NOT IN (SELECT username FROM accounts WHERE working)
), walk AS (
    SELECT username, username AS reached, manager AS next, false AS found, [username] AS seen
    FROM unmanaged
    UNION ALL
    SELECT walk.username, a.username, a.manager, a.working, list_append(seen, a.username)
    FROM walk
    JOIN accounts a ON a.username = walk.next
    WHERE NOT found AND NOT list_contains(seen, a.username)
)
SELECT u.username, u.manager, reached AS acting_manager, (len(seen) - 1)::INTEGER AS steps
FROM unmanaged u
LEFT JOIN walk ON walk.username = u.username AND found

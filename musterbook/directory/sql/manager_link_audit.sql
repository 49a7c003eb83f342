SELECT
    a.username,
    a.managerdn,
    CASE
        WHEN a.managerdn IS NULL OR a.managerdn = '' THEN 'none_given'
        WHEN count(h.username) = 0 THEN 'dangling'
        WHEN count(*) FILTER (NOT h.is_deleted) = 0 THEN 'not_live'
        WHEN count(*) FILTER (NOT h.is_deleted) > 1 THEN 'ambiguous'
        WHEN min(h.username) FILTER (NOT h.is_deleted) = a.username THEN 'self'
        WHEN count(*) FILTER (NOT h.is_deleted AND h.is_active) = 0 THEN 'disabled'
    END AS problem,
    count(*) FILTER (NOT h.is_deleted) AS live_holders
FROM account_mirror a
LEFT JOIN account_mirror h ON h.distinguishedname = a.managerdn
WHERE NOT a.is_deleted
GROUP BY a.username, a.managerdn
HAVING problem IS NOT NULL

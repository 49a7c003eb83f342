WITH nearest AS (
    SELECT username, arg_min(ancestor, depth) AS expected_vp, min(depth) AS steps
    FROM {{reporting_walks}}
    WHERE ancestor IN (SELECT vp FROM account_mirror WHERE NOT is_deleted)
    GROUP BY username
)
SELECT username, vp, expected_vp, steps
FROM nearest
JOIN account_mirror USING (username)
WHERE vp IS DISTINCT FROM expected_vp

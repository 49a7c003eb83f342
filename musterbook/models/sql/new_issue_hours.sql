SELECT id AS issue_id, hours AS actual_hours
FROM {{visible_issues}}
WHERE created >= TIMESTAMP '2023-07-01'

SELECT
    p.id AS project,
    p.label AS pkey,
    count(i.id) AS issues,
    count(i.id) FILTER (resolution IS NULL) AS open_issues,
    count(i.id) FILTER (resolution IS NULL AND duedate < TIMESTAMP '2024-03-30') AS overdue,
    count(i.id) FILTER (resolution IS NULL AND assignee IS NULL) AS unassigned,
    median(hours) AS median_hours
FROM tracker_catalog p
LEFT JOIN {{visible_issues}} i ON i.project = p.id
WHERE p.source_table = 'project'
GROUP BY p.id, p.label

SELECT
    i.id AS issue_id,
    p.label || '-' || issuenum AS issuekey,
    assignee,
    coalesce(a.deleted, a.changed) AS left_on,
    m.username AS hand_to
FROM tracker_issues i
JOIN account_mirror a ON a.username = assignee AND a.is_deleted
LEFT JOIN account_mirror m ON m.username = a.manager AND NOT m.is_deleted AND m.is_active
LEFT JOIN tracker_catalog p ON p.id = i.project AND p.source_table = 'project'
WHERE security IS NULL AND resolution IS NULL

WITH walks AS {{reporting_walks}},
overdue AS (
    SELECT id AS issue_id, assignee, reporter
    FROM tracker_issues
    WHERE security IS NULL AND resolution IS NULL AND duedate < TIMESTAMP '2024-03-30'
      AND assignee IN (SELECT username FROM walks) AND reporter IN (SELECT username FROM walks)
), meeting AS (
    SELECT issue_id, a.ancestor AS escalate_to, a.depth AS assignee_steps, r.depth AS reporter_steps
    FROM overdue
    JOIN walks a ON a.username = assignee
    JOIN walks r ON r.username = reporter AND r.ancestor = a.ancestor
    QUALIFY a.depth = min(a.depth) OVER (PARTITION BY issue_id)
)
SELECT * FROM overdue LEFT JOIN meeting USING (issue_id)

WITH uses AS (
    SELECT reporter AS login, 'reported' AS kind FROM tracker_issues
    UNION ALL
    SELECT assignee, 'assigned' FROM tracker_issues
    UNION ALL
    SELECT author, source_table FROM tracker_records
    WHERE source_table IN ('jiraaction', 'changegroup')
)
SELECT
    login,
    count(*) FILTER (kind = 'reported') AS reported,
    count(*) FILTER (kind = 'assigned') AS assigned,
    count(*) FILTER (kind = 'jiraaction') AS comments,
    count(*) FILTER (kind = 'changegroup') AS edits
FROM uses
WHERE login IS NOT NULL
GROUP BY login

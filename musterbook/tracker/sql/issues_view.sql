WITH labels AS (SELECT source_table AS kind, id AS code, label FROM tracker_catalog)
SELECT
    (SELECT label FROM labels WHERE kind = 'project' AND code = project) || '-' || issuenum
        AS issuekey,
    assignee, reporter, creator,
    (SELECT label FROM labels WHERE kind = 'issuetype' AND code = issuetype) AS issuetype,
    summary, priority,
    (SELECT label FROM labels WHERE kind = 'issuestatus' AND code = issuestatus) AS status,
    (SELECT label FROM labels WHERE kind = 'resolution' AND code = resolution) AS resolution,
    created, updated, duedate, resolutiondate
FROM tracker_issues
WHERE security IS NULL

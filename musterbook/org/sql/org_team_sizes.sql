SELECT
    ancestor AS username,
    count(*) FILTER (depth = 1) AS direct_reports,
    count(*) AS total_reports,
    count(*) FILTER (is_active) AS working_reports,
    max(depth) AS levels
FROM {{org_chart}}
JOIN account_mirror USING (username)
GROUP BY ancestor

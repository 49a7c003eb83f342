SELECT
    sender.department AS from_department,
    receiver.department AS to_department,
    count(*) AS issues,
    count(*) FILTER (resolution IS NULL) AS open_issues,
    avg(hours) AS mean_hours
FROM {{visible_issues}}
LEFT JOIN account_mirror sender ON sender.username = reporter
LEFT JOIN account_mirror receiver ON receiver.username = assignee
GROUP BY ALL

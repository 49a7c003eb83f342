SELECT issuetype, priority, list(hours ORDER BY hours) AS hours
FROM {{visible_issues}}
WHERE hours IS NOT NULL
GROUP BY ALL

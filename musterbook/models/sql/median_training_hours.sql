SELECT median(hours) AS hours
FROM {{visible_issues}}
WHERE resolutiondate < TIMESTAMP '2023-07-01'

SELECT office[1:4] AS office_prefix, count
FROM (SELECT office, count(*) AS count FROM account_mirror GROUP BY ALL)
WHERE office IS NOT NULL
ORDER BY count DESC, office

SELECT region, count(*) AS count
FROM account_mirror
GROUP BY ALL
ORDER BY count DESC, region NULLS LAST

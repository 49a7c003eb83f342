SELECT vp, CASE WHEN vp IS NULL THEN 0 ELSE accounts END AS count
FROM (SELECT vp, count(*) AS accounts FROM account_mirror GROUP BY ALL)
ORDER BY accounts DESC, vp NULLS LAST

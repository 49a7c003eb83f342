SELECT country, count(*) AS count
FROM {{recent_terminations}}
GROUP BY ALL
ORDER BY count DESC, country

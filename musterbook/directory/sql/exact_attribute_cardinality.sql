SELECT pair.key AS attribute, count(DISTINCT pair.value) AS distinct_values
FROM (SELECT unnest(map_entries(attrs)) AS pair FROM directory_feed)
WHERE pair.value IS NOT NULL
GROUP BY ALL
ORDER BY ALL

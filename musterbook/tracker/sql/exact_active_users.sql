WITH active AS (
    SELECT created::DATE AS day, author, count(*) AS records
    FROM tracker_records
    WHERE author IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
)
SELECT
    activity_day,
    sum(records) FILTER (day = activity_day) AS records,
    count(*) FILTER (day = activity_day) AS users_1d,
    count(DISTINCT author) AS users_30d
FROM (SELECT DISTINCT day AS activity_day FROM active)
JOIN active ON day BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
ORDER BY activity_day

WITH noted AS (
    SELECT *
    FROM daily_stats
    UNPIVOT (value FOR metric IN (workflows, customfields, issues, projects, users, users_active))
), days AS (
    SELECT
        metric,
        unnest(generate_series(min(stat_date), DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM noted
    GROUP BY metric
), series AS (
    SELECT days.metric, day AS stat_date, value, noted.stat_date < day AS carried
    FROM days
    ASOF JOIN noted ON noted.metric = days.metric AND day >= noted.stat_date
)
SELECT s.*, s.value - daily.value AS change_1d, s.value - monthly.value AS change_28d
FROM series s
LEFT JOIN series daily ON daily.metric = s.metric AND daily.stat_date = s.stat_date - 1
LEFT JOIN series monthly ON monthly.metric = s.metric AND monthly.stat_date = s.stat_date - 28

WITH uploads AS (
    SELECT project, date_diff('month', DATE '2024-03-01', r.created) AS made, filesize
    FROM tracker_records r
    JOIN tracker_issues i ON i.id = issue_id
    WHERE source_table = 'fileattachment' AND filesize > 0 AND r.created < TIMESTAMP '2024-04-01'
), months AS (
    SELECT project, unnest(generate_series(min(made) - 1, 0)) AS month FROM uploads GROUP BY project
), points AS (
    SELECT project, month, coalesce(sum(filesize) FILTER (made <= month), 0)::BIGINT AS total
    FROM months
    JOIN uploads USING (project)
    GROUP BY ALL
)
SELECT
    project,
    count(*)::INTEGER AS months,
    arg_max(total, month) AS current_bytes,
    regr_slope(total, month) AS bytes_per_month,
    current_bytes + 12 * bytes_per_month AS forecast_bytes
FROM points
GROUP BY project

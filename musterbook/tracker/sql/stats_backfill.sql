WITH days AS (
    SELECT unnest(generate_series(min(stat_date), DATE '2024-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM daily_stats
), made AS (
    SELECT source_table AS kind, created::DATE AS made_on, count(*) AS n, sum(filesize) AS bytes
    FROM tracker_records GROUP BY ALL
    UNION ALL
    SELECT 'new issue', created::DATE, count(*), NULL FROM tracker_issues GROUP BY created::DATE
    UNION ALL
    SELECT 'first run', min(created)::DATE, 1, NULL
    FROM tracker_records WHERE source_table = 'os_wfentry' AND name IS NOT NULL GROUP BY name
)
SELECT
    day AS stat_date,
    day IN (SELECT stat_date FROM daily_stats) AS stored,
    coalesce(sum(n) FILTER (kind = 'new issue'), 0)::BIGINT AS issues,
    coalesce(sum(n) FILTER (kind = 'jiraaction'), 0)::BIGINT AS actions,
    coalesce(sum(n) FILTER (kind = 'changegroup'), 0)::BIGINT AS changegroup,
    coalesce(sum(n) FILTER (kind = 'changeitem'), 0)::BIGINT AS changeitem,
    coalesce(sum(n) FILTER (kind = 'fileattachment'), 0)::BIGINT AS attachments,
    coalesce(sum(n) FILTER (kind = 'first run'), 0)::BIGINT AS workflows,
    round(sum(bytes) FILTER (kind = 'fileattachment') / 1073741824)::BIGINT AS attachments_gb
FROM days
LEFT JOIN made ON made_on <= day
GROUP BY day

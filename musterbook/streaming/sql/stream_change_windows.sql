SELECT
    date_trunc('hour', changed_at) AS hour_start,
    count(*) AS entries,
    count(DISTINCT username) AS accounts,
    count(DISTINCT username) FILTER (NOT is_active) AS disabled_accounts
FROM {{valid_feed}}
WHERE changed_at IS NOT NULL
GROUP BY ALL

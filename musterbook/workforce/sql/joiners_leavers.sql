WITH events AS (
    SELECT created AS day, 1 AS change FROM account_mirror
    UNION ALL
    SELECT coalesce(deleted, changed), -1 FROM account_mirror WHERE is_deleted
)
SELECT
    date_trunc('month', day)::DATE AS month,
    count(*) FILTER (change = 1) AS joined,
    count(*) FILTER (change = -1) AS departed,
    sum(change)::BIGINT AS net
FROM events
WHERE day IS NOT NULL
GROUP BY ALL

SELECT
    username,
    coalesce(deleted, changed) AS left_on,
    count(*) AS records,
    min(r.created) AS first_seen,
    max(r.created) AS last_seen
FROM tracker_records r
JOIN account_mirror ON username = author
WHERE is_deleted AND r.created::DATE > left_on
GROUP BY ALL

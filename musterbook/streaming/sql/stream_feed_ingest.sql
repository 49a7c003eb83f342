SELECT
    export_day,
    coalesce(reject_reason, 'accepted') AS outcome,
    count(*) AS entries,
    count(DISTINCT nullif(username, '')) AS accounts
FROM {{parsed_feed}}
GROUP BY ALL

WITH steps AS (
    SELECT
        username,
        date_trunc('month', changed)::DATE AS month,
        lag(department) OVER (PARTITION BY username ORDER BY entry_rank) AS from_department,
        department AS to_department
    FROM {{valid_feed}}
    WHERE changed IS NOT NULL AND department <> ''
)
SELECT
    month, from_department, to_department,
    count(*) AS transfers, count(DISTINCT username) AS accounts
FROM steps
WHERE from_department <> to_department
GROUP BY ALL

SELECT
    seq,
    username,
    changed AS change_day,
    CASE WHEN is_active THEN 'enabled' ELSE 'disabled' END AS change,
    lag(seq) OVER account AS previous_seq
FROM {{valid_feed}}
WHERE changed IS NOT NULL
WINDOW account AS (PARTITION BY username ORDER BY entry_rank)
QUALIFY is_active <> lag(is_active) OVER account

WITH states AS (
    SELECT
        username, seq, changed, entry_rank, is_active,
        last_value(title IGNORE NULLS) OVER account AS title,
        last_value(department IGNORE NULLS) OVER account AS department,
        last_value(managerdn IGNORE NULLS) OVER account AS managerdn
    FROM {{valid_feed}}
    WHERE changed IS NOT NULL
    WINDOW account AS (PARTITION BY username ORDER BY entry_rank)
), starts AS (
    SELECT *
    FROM states
    WINDOW account AS (PARTITION BY username ORDER BY entry_rank)
    QUALIFY title IS DISTINCT FROM lag(title) OVER account
         OR department IS DISTINCT FROM lag(department) OVER account
         OR managerdn IS DISTINCT FROM lag(managerdn) OVER account
         OR is_active IS DISTINCT FROM lag(is_active) OVER account
)
SELECT
    username,
    (row_number() OVER account)::INTEGER AS version,
    seq,
    changed AS valid_from,
    lead(changed) OVER account AS valid_to,
    title, department, managerdn, is_active
FROM starts
WINDOW account AS (PARTITION BY username ORDER BY entry_rank)

WITH named AS (
    SELECT
        username, country, created, is_deleted,
        coalesce(deleted, changed) AS left_on,
        nullif(lower(trim(name, ' ')), '') AS name
    FROM account_mirror
), pairs AS (
    SELECT
        live.username,
        former.username AS former_username,
        (live.name <> former.name)::INTEGER AS edits,
        (live.created - former.left_on)::INTEGER AS gap_days,
        live.name AS a,
        former.name AS b
    FROM named live
    JOIN named former ON live.country = former.country AND live.created >= former.left_on
    -- This function counts bytes, of which one code point has up to four.
    WHERE NOT live.is_deleted AND former.is_deleted AND levenshtein(live.name, former.name) <= 4
)
SELECT username, former_username, edits, gap_days
FROM pairs
WHERE list_bool_or([
    a[1:i] = b[1:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
    FOR i IN range(length(a) + 1)
])
QUALIFY row_number() OVER (PARTITION BY username ORDER BY edits, gap_days, former_username) = 1

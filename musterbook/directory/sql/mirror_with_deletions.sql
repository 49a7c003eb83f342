-- "mirror" with the unlisted live accounts marked as deleted.
SELECT * EXCLUDE (missing) REPLACE (
    CASE WHEN missing THEN true ELSE is_deleted END AS is_deleted,
    CASE WHEN missing THEN DATE '2024-03-30' ELSE deleted END AS deleted
)
FROM (
    SELECT
        *,
        NOT is_deleted AND username <> ''
            AND NOT EXISTS (SELECT 1 FROM directory_snapshot WHERE entry_key = username) AS missing
    FROM mirror
)

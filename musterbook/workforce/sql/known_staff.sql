SELECT *, CASE WHEN is_deleted THEN coalesce(deleted, changed) END AS left_on
FROM account_mirror
WHERE created <= DATE '2024-03-30' AND (NOT is_deleted OR left_on IS NOT NULL)

SELECT *
FROM account_mirror
WHERE is_deleted AND NOT is_active
  AND COLUMNS(['givenname', 'country']) IS NOT NULL
  AND changed > DATE '2024-02-29'

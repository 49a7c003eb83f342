SELECT
    max(gravatar_check_date) AS last_check,
    last_check IS NULL OR last_check < DATE '2024-03-30' AS due
FROM account_mirror

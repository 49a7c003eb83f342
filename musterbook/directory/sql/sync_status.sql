WITH pending AS {{pending_entries}}
SELECT
    max_changed,
    bound,
    (SELECT count(*) FROM pending) AS pending_entries,
    (SELECT count(DISTINCT username) FROM pending) AS pending_accounts,
    (SELECT count(DISTINCT username) FROM pending ANTI JOIN account_mirror USING (username))
        AS new_accounts,
    (SELECT count(*) FROM {{live_accounts}}) AS live_accounts,
    (SELECT last_check FROM {{avatar_check_due}}) AS last_avatar_check,
    (SELECT due FROM {{avatar_check_due}}) AS avatar_check_due
FROM {{sync_watermark}}

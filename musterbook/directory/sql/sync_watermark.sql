SELECT max(changed) AS max_changed, strftime(max(changed), '%Y%m%d') || '000000.0Z' AS bound
FROM account_mirror

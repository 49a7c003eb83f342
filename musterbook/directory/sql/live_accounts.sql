SELECT username FROM account_mirror WHERE NOT is_deleted AND username <> ''

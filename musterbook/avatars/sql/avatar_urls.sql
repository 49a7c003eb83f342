SELECT username, {{avatar_address}} AS url FROM account_mirror WHERE NOT is_deleted

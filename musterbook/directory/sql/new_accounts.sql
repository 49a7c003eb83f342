SELECT * FROM {{upsert_accounts}} ANTI JOIN account_mirror USING (username)

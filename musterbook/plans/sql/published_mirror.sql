SELECT * FROM account_mirror

SELECT username, useraccountcontrol, (useraccountcontrol & 2) = 0 AS is_active FROM account_mirror

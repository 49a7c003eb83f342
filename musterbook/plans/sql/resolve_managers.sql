WITH mirror AS (SELECT * FROM account_mirror)
SELECT username, managerdn, manager FROM {{mirror_with_managers}}

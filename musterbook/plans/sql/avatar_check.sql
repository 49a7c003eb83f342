WITH mirror AS (SELECT * FROM account_mirror)
SELECT username, has_gravatar, gravatar_check_date FROM {{mirror_with_avatars}}

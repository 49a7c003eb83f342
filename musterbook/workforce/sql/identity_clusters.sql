WITH RECURSIVE contacts AS (
    SELECT username, 'mail ' || nullif(lower(trim(mail, ' ')), '') AS contact FROM account_mirror
    UNION ALL
    SELECT username, 'mobile ' || nullif(regexp_replace(mobile, '[^0-9]', '', 'g'), '')
    FROM account_mirror
), links AS (
    SELECT DISTINCT a.username, b.username AS other FROM contacts a JOIN contacts b USING (contact)
), reach AS (
    SELECT username, username AS other FROM account_mirror
    UNION
    SELECT reach.username, links.other FROM reach JOIN links ON links.username = reach.other
)
SELECT username, min(other) AS person, count(*) AS accounts FROM reach GROUP BY username

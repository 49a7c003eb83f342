WITH mirror AS {{upsert_accounts}},
sides AS (
    SELECT 'old' AS side, * FROM account_mirror
    UNION ALL
    SELECT 'new' AS side, * FROM mirror
), cells AS (
    SELECT side, username, column_name, value
    FROM (SELECT * REPLACE (is_active::VARCHAR AS is_active) FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        mail, title, managerdn, country, locale, state, distinguishedname, postalcode, phone,
        givenname, fax, department, company, streetaddress, samaccounttype, mobile, vp, region,
        office, name, is_active
    ))
)
SELECT username, 'update' AS action, column_name, o.value AS old_value, n.value AS new_value
FROM cells o
JOIN cells n USING (username, column_name)
WHERE o.side = 'old' AND n.side = 'new' AND o.value IS DISTINCT FROM n.value
UNION ALL
SELECT username, 'insert', NULL, NULL, NULL FROM mirror ANTI JOIN account_mirror USING (username)
UNION ALL
SELECT username, 'delete', NULL, NULL, NULL
FROM {{mirror_with_deletions}} marked
JOIN mirror USING (username)
WHERE marked.is_deleted AND NOT mirror.is_deleted

WITH sides AS (
    SELECT 'stored' AS side, * FROM account_mirror
    UNION ALL BY NAME
    SELECT 'listed' AS side, * FROM {{newest_listed_entries}}
), cells AS (
    SELECT side, username, is_deleted, column_name, value
    FROM sides
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        mail, title, managerdn, country, locale, state, distinguishedname, postalcode, phone,
        givenname, fax, department, company, streetaddress, samaccounttype, mobile, vp, region,
        office, name
    ))
), compared AS (
    SELECT
        username,
        bool_or(s.is_deleted IS TRUE) AS returned,
        coalesce(list(column_name ORDER BY column_name)
            FILTER (l.value IS NOT NULL AND l.value IS DISTINCT FROM s.value), []) AS differing,
        coalesce(list(column_name ORDER BY column_name)
            FILTER (l.value IS NULL AND s.value IS NOT NULL), []) AS stale
    FROM cells s
    JOIN cells l USING (username, column_name)
    WHERE s.side = 'stored' AND l.side = 'listed'
    GROUP BY username
)
SELECT * FROM compared WHERE returned OR len(differing) + len(stale) > 0

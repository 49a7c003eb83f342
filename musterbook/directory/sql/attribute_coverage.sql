WITH entries AS (
    SELECT DISTINCT ON (seq) * FROM directory_snapshot
), pairs AS (
    SELECT unnest(map_keys(attrs)) AS attribute, unnest(map_values(attrs)) AS value FROM entries
)
SELECT
    attribute,
    attribute IN (
        'sAMAccountName', 'mail', 'title', 'manager', 'c', 'l', 'st', 'distinguishedName',
        'postalCode', 'telephoneNumber', 'givenName', 'facsimileTelephoneNumber', 'department',
        'company', 'streetAddress', 'sAMAccountType', 'mobile', 'extensionAttribute14',
        'extensionAttribute15', 'extensionAttribute3', 'name', 'userAccountControl',
        'whenCreated', 'whenChanged'
    ) AS mapped,
    count(*) AS entries,
    count(*) FILTER (trim(value, ' ') = '') AS blank,
    max(length(value))::INTEGER AS max_length,
    count(*) / (SELECT count(*) FROM entries) AS coverage
FROM pairs
WHERE value IS NOT NULL
GROUP BY attribute

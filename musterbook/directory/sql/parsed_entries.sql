-- The distinct rows of "entries" with the mirror's columns and the reason, if any, to reject them.
WITH picked AS (
    SELECT DISTINCT ON (seq)
        * EXCLUDE (attrs),
        coalesce(attrs['sAMAccountName'], entry_key) AS username,
        attrs['mail'] AS mail,
        attrs['title'] AS title,
        attrs['manager'] AS managerdn,
        attrs['c'] AS country,
        attrs['l'] AS locale,
        attrs['st'] AS state,
        attrs['distinguishedName'] AS distinguishedname,
        attrs['postalCode'] AS postalcode,
        attrs['telephoneNumber'] AS phone,
        attrs['givenName'] AS givenname,
        attrs['facsimileTelephoneNumber'] AS fax,
        attrs['department'] AS department,
        attrs['company'] AS company,
        attrs['streetAddress'] AS streetaddress,
        attrs['sAMAccountType'] AS samaccounttype,
        attrs['mobile'] AS mobile,
        attrs['extensionAttribute14'] AS vp,
        attrs['extensionAttribute15'] AS region,
        attrs['extensionAttribute3'] AS office,
        attrs['name'] AS name,
        trim(attrs['userAccountControl'], ' ') AS control,
        attrs['whenCreated'] AS when_created,
        attrs['whenChanged'] AS when_changed
    FROM entries
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(control, '[+-]?[0-9]{1,18}')
             THEN try_cast(control AS BIGINT) END AS useraccountcontrol,
        CASE WHEN regexp_matches(when_created, '^[0-9]{8}') AND when_created >= '0001'
             THEN try_strptime(when_created[1:8], '%Y%m%d')::DATE END AS created,
        CASE WHEN regexp_matches(when_changed, '^[0-9]{8}') AND when_changed >= '0001'
             THEN try_strptime(when_changed[1:8], '%Y%m%d')::DATE END AS changed,
        CASE WHEN regexp_matches(when_changed, '^[0-9]{14}')
             THEN try_strptime(when_changed[1:14], '%Y%m%d%H%M%S') END AS changed_at
    FROM picked
)
SELECT
    *,
    (useraccountcontrol & 2) = 0 AS is_active,
    CASE
        WHEN username IS NULL OR username = '' THEN 'missing_key'
        WHEN useraccountcontrol IS NULL THEN 'bad_control'
        WHEN (when_created IS NULL) <> (created IS NULL) THEN 'bad_date'
        WHEN (when_changed IS NULL) <> (changed IS NULL) THEN 'bad_date'
    END AS reject_reason,
    row_number() OVER (ORDER BY when_changed NULLS FIRST, seq) AS entry_rank
FROM typed

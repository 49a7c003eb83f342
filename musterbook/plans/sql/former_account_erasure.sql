WITH accounts AS (
    SELECT *, {{avatar_address}} AS url,
           (is_deleted AND DATE '2024-03-30' - coalesce(deleted, changed) > 30) IS TRUE
               AND NOT EXISTS (SELECT 1 FROM directory_snapshot WHERE entry_key = username)
               AS expired
    FROM account_mirror
)
SELECT username, expired,
       CASE WHEN NOT expired THEN mail END AS mail,
       CASE WHEN NOT expired THEN name END AS name,
       CASE WHEN NOT expired THEN givenname END AS givenname,
       CASE WHEN NOT expired THEN distinguishedname END AS distinguishedname,
       CASE WHEN NOT expired THEN phone END AS phone,
       CASE WHEN NOT expired THEN fax END AS fax,
       CASE WHEN NOT expired THEN mobile END AS mobile,
       CASE WHEN NOT expired THEN streetaddress END AS streetaddress,
       CASE WHEN NOT expired THEN postalcode END AS postalcode,
       CASE WHEN NOT expired THEN info END AS info,
       (SELECT count(*) FROM directory_feed
        WHERE coalesce(attrs['sAMAccountName'], entry_key) = username AND NOT expired) AS feed_rows,
       EXISTS (SELECT 1 FROM avatar_payloads JOIN accounts holder USING (url)
               WHERE url = own.url AND NOT holder.expired) AS has_payload
FROM accounts own

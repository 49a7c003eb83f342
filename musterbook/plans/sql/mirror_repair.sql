WITH marked AS (
    SELECT *, username != '' AND EXISTS (
        SELECT 1 FROM directory_snapshot WHERE entry_key = username) AS listed
    FROM account_mirror
), mirror AS (
    SELECT m.* EXCLUDE (listed) REPLACE (
        CASE WHEN listed THEN false
             WHEN m.username != '' AND m.is_deleted IS NULL THEN true
             ELSE m.is_deleted END AS is_deleted,
        if(listed, NULL, m.deleted) AS deleted,
        if(e.seq IS NULL OR e.mail IS NOT NULL, m.mail, NULL) AS mail,
        if(e.seq IS NULL OR e.title IS NOT NULL, m.title, NULL) AS title,
        if(e.seq IS NULL OR e.managerdn IS NOT NULL, m.managerdn, NULL) AS managerdn,
        if(e.seq IS NULL OR e.country IS NOT NULL, m.country, NULL) AS country,
        if(e.seq IS NULL OR e.locale IS NOT NULL, m.locale, NULL) AS locale,
        if(e.seq IS NULL OR e.state IS NOT NULL, m.state, NULL) AS state,
        if(e.seq IS NULL OR e.distinguishedname IS NOT NULL, m.distinguishedname, NULL) AS distinguishedname,
        if(e.seq IS NULL OR e.postalcode IS NOT NULL, m.postalcode, NULL) AS postalcode,
        if(e.seq IS NULL OR e.phone IS NOT NULL, m.phone, NULL) AS phone,
        if(e.seq IS NULL OR e.givenname IS NOT NULL, m.givenname, NULL) AS givenname,
        if(e.seq IS NULL OR e.fax IS NOT NULL, m.fax, NULL) AS fax,
        if(e.seq IS NULL OR e.department IS NOT NULL, m.department, NULL) AS department,
        if(e.seq IS NULL OR e.company IS NOT NULL, m.company, NULL) AS company,
        if(e.seq IS NULL OR e.streetaddress IS NOT NULL, m.streetaddress, NULL) AS streetaddress,
        if(e.seq IS NULL OR e.samaccounttype IS NOT NULL, m.samaccounttype, NULL) AS samaccounttype,
        if(e.seq IS NULL OR e.mobile IS NOT NULL, m.mobile, NULL) AS mobile,
        if(e.seq IS NULL OR e.vp IS NOT NULL, m.vp, NULL) AS vp,
        if(e.seq IS NULL OR e.region IS NOT NULL, m.region, NULL) AS region,
        if(e.seq IS NULL OR e.office IS NOT NULL, m.office, NULL) AS office,
        if(e.seq IS NULL OR e.name IS NOT NULL, m.name, NULL) AS name,
        if(e.seq IS NULL OR e.managerdn IS NOT NULL, m.manager, NULL) AS manager
    )
    FROM marked m LEFT JOIN {{newest_listed_entries}} e ON e.username = m.username
)
SELECT * FROM {{mirror_with_managers}}

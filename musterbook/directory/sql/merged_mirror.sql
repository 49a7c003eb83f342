-- "mirror" with the rows of "accounts" merged in.
SELECT
    coalesce(m.username, a.username) AS username,
    coalesce(a.mail, m.mail) AS mail,
    coalesce(a.title, m.title) AS title,
    coalesce(a.managerdn, m.managerdn) AS managerdn,
    coalesce(a.country, m.country) AS country,
    coalesce(a.locale, m.locale) AS locale,
    coalesce(a.state, m.state) AS state,
    coalesce(a.distinguishedname, m.distinguishedname) AS distinguishedname,
    coalesce(a.postalcode, m.postalcode) AS postalcode,
    coalesce(a.phone, m.phone) AS phone,
    coalesce(a.created, m.created) AS created,
    coalesce(a.changed, m.changed) AS changed,
    coalesce(a.givenname, m.givenname) AS givenname,
    coalesce(a.fax, m.fax) AS fax,
    coalesce(a.department, m.department) AS department,
    coalesce(a.company, m.company) AS company,
    coalesce(a.streetaddress, m.streetaddress) AS streetaddress,
    m.objectguid,
    coalesce(a.samaccounttype, m.samaccounttype) AS samaccounttype,
    coalesce(a.mobile, m.mobile) AS mobile,
    m.samaccountname,
    m.has_gravatar,
    coalesce(a.is_active, m.is_active) AS is_active,
    m.gravatar_check_date,
    m.info,
    coalesce(a.vp, m.vp) AS vp,
    coalesce(a.region, m.region) AS region,
    coalesce(a.office, m.office) AS office,
    m.manager,
    CASE WHEN m.username IS NULL THEN false ELSE m.is_deleted END AS is_deleted,
    coalesce(a.name, m.name) AS name,
    coalesce(a.useraccountcontrol, m.useraccountcontrol) AS useraccountcontrol,
    coalesce(m.counter, -1) + coalesce(a.sightings, 0) AS counter,
    m.guid,
    m.deleted
FROM mirror m
FULL JOIN accounts a ON a.username = m.username

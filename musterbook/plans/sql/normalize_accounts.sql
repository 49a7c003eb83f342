SELECT
    seq, username, mail, title, managerdn, country, locale, state, distinguishedname, postalcode,
    phone, givenname, fax, department, company, streetaddress, samaccounttype, mobile, vp, region,
    office, name,
    CASE WHEN reject_reason IS NULL THEN useraccountcontrol END AS useraccountcontrol,
    CASE WHEN reject_reason IS NULL THEN is_active END AS is_active,
    CASE WHEN reject_reason IS NULL THEN created END AS created,
    CASE WHEN reject_reason IS NULL THEN changed END AS changed,
    reject_reason
FROM {{parsed_feed}}

SELECT
    username, mail, title, managerdn, country, locale, state, distinguishedname, postalcode, phone,
    givenname, fax, department, company, streetaddress, samaccounttype, mobile, vp, region, office,
    name, useraccountcontrol, is_active, created, changed
FROM {{valid_feed}}
QUALIFY entry_rank = max(entry_rank) OVER (PARTITION BY username)

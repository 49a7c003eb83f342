SELECT
    grouping(region, country, department)::INTEGER AS totalled,
    region, country, department,
    count(*) AS accounts,
    count(*) FILTER (NOT is_deleted) AS live,
    count(*) FILTER (NOT is_deleted AND is_active) AS working,
    count(*) FILTER (is_deleted) AS removed
FROM account_mirror
GROUP BY CUBE (region, country, department)
HAVING count(*) > 0

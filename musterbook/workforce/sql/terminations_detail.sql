SELECT
    username, title, country, locale, changed, givenname, department, region,
    year(span)::INTEGER AS age_years,
    month(span)::INTEGER AS age_months,
    day(span)::INTEGER AS age_days
FROM (
    SELECT *, age(TIMESTAMP '2024-03-30', created::TIMESTAMP) AS span FROM {{recent_terminations}}
)
ORDER BY country, locale NULLS LAST, givenname, username

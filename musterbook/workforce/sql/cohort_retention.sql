WITH years AS (
    SELECT
        company,
        left_on,
        year(created)::INTEGER AS hire_year,
        unnest(generate_series(year(created), 2024))::INTEGER AS calendar_year
    FROM {{known_staff}}
)
SELECT
    company, hire_year, calendar_year,
    count(*) AS hired,
    count(*) FILTER (
        left_on IS NULL OR left_on > least(make_date(calendar_year, 12, 31), DATE '2024-03-30')
    ) AS remaining,
    remaining / hired AS retention
FROM years
GROUP BY company, hire_year, calendar_year

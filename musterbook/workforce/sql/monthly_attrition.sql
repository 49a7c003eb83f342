WITH staff AS (
    SELECT
        region,
        date_trunc('month', created)::DATE AS came,
        CASE WHEN left_on <= DATE '2024-03-30'
             THEN date_trunc('month', greatest(left_on, created))::DATE END AS went
    FROM {{known_staff}}
), months AS (
    SELECT
        region,
        unnest(generate_series(min(came), DATE '2024-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM staff
    GROUP BY region
), counted AS (
    SELECT
        months.region,
        month,
        count(*) FILTER (came = month) AS joined,
        count(*) FILTER (went = month) AS departed,
        count(*) FILTER (came <= month) - count(*) FILTER (went <= month) AS headcount
    FROM months
    JOIN staff ON staff.region IS NOT DISTINCT FROM months.region
    GROUP BY ALL
)
SELECT
    *,
    departed / nullif(lag(headcount) OVER (PARTITION BY region ORDER BY month), 0) AS attrition
FROM counted

WITH spans AS (
    SELECT
        project,
        date_trunc('month', created)::DATE AS came,
        CASE WHEN resolutiondate IS NOT NULL
             THEN date_trunc('month', greatest(resolutiondate, created))::DATE END AS went
    FROM {{visible_issues}}
    WHERE created < TIMESTAMP '2024-04-01'
), months AS (
    SELECT
        project,
        unnest(generate_series(min(came), DATE '2024-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM spans
    GROUP BY project
)
SELECT
    months.project,
    month,
    count(*) FILTER (came = month) AS opened,
    count(*) FILTER (went = month) AS resolved,
    count(*) FILTER (came <= month) - count(*) FILTER (went <= month) AS backlog
FROM months
JOIN spans ON spans.project IS NOT DISTINCT FROM months.project
GROUP BY ALL

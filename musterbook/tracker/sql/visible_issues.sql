SELECT
    *,
    CASE WHEN resolutiondate >= created
         THEN (epoch_us(resolutiondate) - epoch_us(created)) / 3600000000 END AS hours
FROM tracker_issues
WHERE security IS NULL

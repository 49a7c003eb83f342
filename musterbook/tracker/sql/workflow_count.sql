SELECT 'workflows' AS metric, count(DISTINCT name) AS value
FROM tracker_records
WHERE source_table = 'os_wfentry'

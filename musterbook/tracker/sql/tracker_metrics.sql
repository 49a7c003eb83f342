SELECT 'plugins' AS metric, count(*) FILTER (pluginenabled = 'true') AS value
FROM tracker_catalog
WHERE source_table = 'pluginstate'
UNION ALL SELECT * FROM {{table_row_counts}}
UNION ALL SELECT * FROM {{workflow_count}}
UNION ALL SELECT * FROM {{active_user_count}}
UNION ALL SELECT * FROM {{attachment_volume}}
ORDER BY metric

SELECT * FROM {{record_counts}}
UNION ALL SELECT * FROM {{workflow_count}}
UNION ALL SELECT * FROM {{attachment_volume}}

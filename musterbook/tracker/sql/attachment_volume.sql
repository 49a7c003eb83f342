SELECT 'attachments_gb' AS metric, round(sum(filesize) / 1073741824)::BIGINT AS value
FROM tracker_records
WHERE source_table = 'fileattachment'

SELECT
    project,
    count(*) AS attachments,
    coalesce(sum(filesize), 0)::BIGINT AS total_bytes,
    max(filesize) AS largest_bytes,
    coalesce(sum(filesize) FILTER (is_deleted), 0)::BIGINT AS leaver_bytes
FROM tracker_records
LEFT JOIN tracker_issues ON tracker_issues.id = issue_id
LEFT JOIN account_mirror ON username = author
WHERE source_table = 'fileattachment'
GROUP BY project

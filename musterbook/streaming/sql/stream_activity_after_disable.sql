SELECT source_table, id, author, r.created, max(changed_at) AS locked_at
FROM tracker_records r
JOIN {{valid_feed}} entry ON username = author
WHERE NOT is_active AND r.created > changed_at AND r.created <= changed_at + INTERVAL 24 HOUR
GROUP BY ALL

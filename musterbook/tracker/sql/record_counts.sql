SELECT metric, count(id) AS value
FROM (VALUES
    ('actions', 'jiraaction'),
    ('agileboards', 'AO_60DB71_RAPIDVIEW'),
    ('attachments', 'fileattachment'),
    ('changegroup', 'changegroup'),
    ('changeitem', 'changeitem'),
    ('dashboards', 'portalpage')
) counted (metric, source_table)
LEFT JOIN tracker_records USING (source_table)
GROUP BY metric

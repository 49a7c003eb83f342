SELECT metric, count(id) AS value
FROM (VALUES
    ('customfields', 'customfield'),
    ('fieldconfigscheme', 'fieldconfigscheme'),
    ('fieldlayouts', 'fieldlayout'),
    ('fieldlayoutschemes', 'fieldlayoutscheme'),
    ('fieldscreens', 'fieldscreen'),
    ('fieldscreenschemes', 'fieldscreenscheme'),
    ('issuelinktypes', 'issuelinktype'),
    ('issuetypes', 'issuetype'),
    ('issuetypescreenschemes', 'issuetypescreenscheme'),
    ('projects', 'project'),
    ('roles', 'projectrole'),
    ('statuses', 'issuestatus')
) counted (metric, source_table)
LEFT JOIN tracker_catalog USING (source_table)
GROUP BY metric
UNION ALL SELECT * FROM {{record_counts}}
UNION ALL SELECT 'issues', count(id) FROM tracker_issues
UNION ALL SELECT 'users', count(id) FROM tracker_users

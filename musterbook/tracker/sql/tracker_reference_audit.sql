WITH links AS (
    SELECT
        'tracker_issues.' || kind AS reference,
        code IS NULL AS is_unset,
        (SELECT count(*) FROM tracker_catalog c WHERE source_table = kind AND c.id = code)
            AS targets
    FROM tracker_issues
    UNPIVOT INCLUDE NULLS (code FOR kind IN (project, issuetype, issuestatus, resolution))
    UNION ALL
    SELECT 'tracker_users.directory_id', directory_id IS NULL,
        (SELECT count(*) FROM tracker_catalog c
         WHERE source_table = 'cwd_directory' AND c.id = directory_id)
    FROM tracker_users
    UNION ALL
    SELECT 'tracker_user_attributes.user_id', user_id IS NULL,
        (SELECT count(*) FROM tracker_users u WHERE u.id = user_id)
    FROM tracker_user_attributes
    UNION ALL
    SELECT 'saved_filters.authorname', authorname IS NULL,
        (SELECT count(*) FROM tracker_users WHERE user_name = authorname)
    FROM saved_filters
    UNION ALL
    SELECT 'share_permissions.entityid', entityid IS NULL,
        (SELECT count(*) FROM saved_filters f WHERE f.id = entityid)
    FROM share_permissions
    WHERE entitytype = 'SearchRequest'
)
SELECT
    reference,
    count(is_unset) AS checked,
    count(*) FILTER (is_unset) AS unset,
    count(*) FILTER (NOT is_unset AND targets = 0) AS dangling,
    count(*) FILTER (targets > 1) AS ambiguous
FROM (VALUES
    ('tracker_issues.project'), ('tracker_issues.issuetype'), ('tracker_issues.issuestatus'),
    ('tracker_issues.resolution'), ('tracker_users.directory_id'),
    ('tracker_user_attributes.user_id'), ('saved_filters.authorname'),
    ('share_permissions.entityid')
) audited (reference)
LEFT JOIN links USING (reference)
GROUP BY reference

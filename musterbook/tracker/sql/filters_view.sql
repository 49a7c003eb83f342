WITH grants AS (SELECT entityid FROM share_permissions WHERE entitytype = 'SearchRequest')
SELECT saved_filters.*, active, entityid IS NOT NULL AS is_shared
FROM saved_filters
LEFT JOIN tracker_users ON user_name = authorname
LEFT JOIN grants ON entityid = saved_filters.id

SELECT
    f.id AS filter_id,
    filtername,
    authorname,
    fav_count,
    (SELECT count(*) FROM share_permissions WHERE entityid = f.id AND entitytype = 'SearchRequest')
        AS shares,
    CASE
        WHEN EXISTS (SELECT 1 FROM account_mirror m WHERE m.username = authorname AND is_deleted)
            THEN 'left'
        WHEN NOT EXISTS (SELECT 1 FROM tracker_users WHERE user_name = authorname)
            THEN 'unknown'
        WHEN NOT EXISTS (SELECT 1 FROM tracker_users WHERE user_name = authorname AND active = 1)
            THEN 'inactive'
    END AS reason
FROM saved_filters f
WHERE shares > 0 AND reason IS NOT NULL

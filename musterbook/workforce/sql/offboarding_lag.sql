WITH leavers AS (
    SELECT * FROM account_mirror WHERE is_deleted
), seen AS (
    SELECT f.username, f.changed, f.is_active, f.entry_rank
    FROM {{valid_feed}} f JOIN leavers USING (username)
    WHERE f.changed <= coalesce(leavers.deleted, f.changed)
), final_runs AS (
    SELECT username, min(changed) AS since
    FROM seen e
    WHERE NOT EXISTS (SELECT 1 FROM seen later WHERE later.username = e.username
                      AND later.entry_rank >= e.entry_rank AND later.is_active)
    GROUP BY username
), dated AS (
    SELECT username,
           (SELECT max(r.created)::DATE FROM tracker_records r
            WHERE lower(r.author) = lower(leavers.username)) AS last_activity,
           coalesce(since, CASE WHEN NOT is_active THEN changed END) AS disabled_on,
           CASE WHEN since IS NOT NULL THEN 'feed'
                WHEN disabled_on IS NOT NULL THEN 'mirror' END AS disabled_source,
           deleted AS removed_on
    FROM leavers LEFT JOIN final_runs USING (username)
)
SELECT *,
       (disabled_on - last_activity)::INTEGER AS activity_to_disable_days,
       (removed_on - disabled_on)::INTEGER AS disable_to_removal_days,
       (removed_on - last_activity)::INTEGER AS activity_to_removal_days
FROM dated

-- "mirror" after the avatar check, if that is due.
SELECT * EXCLUDE (checked, url) REPLACE (
    CASE WHEN checked THEN (url IN {{personal_pictures}}) IS TRUE
         ELSE has_gravatar END AS has_gravatar,
    CASE WHEN checked THEN DATE '2024-03-30' ELSE gravatar_check_date END AS gravatar_check_date
)
FROM (
    SELECT
        *,
        NOT is_deleted AND (SELECT due FROM {{avatar_check_due}}) AS checked,
        {{avatar_address}} AS url
    FROM mirror
)

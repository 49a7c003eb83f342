WITH valid AS (
    SELECT 2 AS origin, username, entry_rank, attrs
    FROM (WITH entries AS (SELECT * FROM directory_snapshot) SELECT * FROM {{parsed_entries}})
    JOIN directory_snapshot USING (seq)
    WHERE reject_reason IS NULL
    UNION ALL
    SELECT 1, username, entry_rank, attrs FROM {{valid_feed}} JOIN directory_feed USING (seq)
), newest AS (
    SELECT username,
           any_value(attrs['st'] ORDER BY origin DESC, entry_rank DESC) AS region,
           any_value(attrs['streetAddress'] ORDER BY origin DESC, entry_rank DESC) AS office,
           any_value(attrs['description'] ORDER BY origin DESC, entry_rank DESC) AS info
    FROM valid
    GROUP BY username
)
SELECT m.* REPLACE (
    coalesce(n.region, m.region) AS region,
    coalesce(n.office, m.office) AS office,
    coalesce(n.info, m.info) AS info
)
FROM account_mirror m LEFT JOIN newest n USING (username)

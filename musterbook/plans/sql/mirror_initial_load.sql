WITH loaded AS (
    WITH mirror AS (SELECT * FROM account_mirror WHERE false), accounts AS {{newest_listed_entries}}
    SELECT * FROM {{merged_mirror}}
), resolved AS (
    WITH mirror AS (SELECT * FROM loaded) SELECT * FROM {{mirror_with_managers}}
)
SELECT * FROM resolved

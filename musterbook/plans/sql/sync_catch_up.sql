WITH valid AS {{valid_feed}},
seen AS (
    SELECT
        *,
        greatest(
            (SELECT max(changed) FROM account_mirror),
            (SELECT max(e.changed) FROM valid e WHERE e.export_day < v.export_day)
        ) AS watermark
    FROM valid v
), applied AS (
    SELECT *
    FROM seen
    WHERE watermark IS NULL OR changed >= watermark
    QUALIFY entry_rank = max(entry_rank) OVER (PARTITION BY username, export_day)
), accounts AS (
    -- arg_max skips nulls, so each column gets its last present value.
    SELECT username, arg_max(COLUMNS(* EXCLUDE (username)), export_day), count(*) AS sightings
    FROM applied
    GROUP BY username
), merged AS (
    WITH mirror AS (SELECT * FROM account_mirror) SELECT * FROM {{merged_mirror}}
), resolved AS (
    WITH mirror AS (SELECT * FROM merged) SELECT * FROM {{mirror_with_managers}}
)
SELECT * FROM resolved

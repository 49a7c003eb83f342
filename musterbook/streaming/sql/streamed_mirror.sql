-- The mirror after the whole feed was streamed in one batch. With more batches "counter" is
-- higher, and "manager" can differ where no live account holds the manager DN in the end.
WITH applied AS (
    SELECT entry.*
    FROM {{valid_feed}} entry
    LEFT JOIN account_mirror stored USING (username)
    WHERE (entry.changed < stored.changed) IS NOT TRUE
), accounts AS (
    -- arg_max skips nulls, so each column gets its last present value.
    SELECT username, arg_max(COLUMNS(* EXCLUDE (username)), entry_rank), 1 AS sightings
    FROM applied
    GROUP BY username
), merged AS (
    WITH mirror AS (SELECT * FROM account_mirror) SELECT * FROM {{merged_mirror}}
), resolved AS (
    WITH mirror AS (SELECT * FROM merged) SELECT * FROM {{mirror_with_managers}}
)
SELECT * FROM resolved

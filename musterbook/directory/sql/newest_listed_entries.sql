WITH entries AS (SELECT * FROM directory_snapshot)
SELECT *, 1 AS sightings
FROM {{parsed_entries}}
WHERE reject_reason IS NULL
QUALIFY entry_rank = max(entry_rank) OVER (PARTITION BY username)

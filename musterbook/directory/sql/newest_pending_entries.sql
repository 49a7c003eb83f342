SELECT *, 1 AS sightings
FROM {{pending_entries}}
QUALIFY entry_rank = max(entry_rank) OVER (PARTITION BY username)

SELECT username, seq, when_changed, count(*) OVER account AS versions
FROM {{valid_feed}}
WINDOW account AS (PARTITION BY username)
QUALIFY entry_rank = max(entry_rank) OVER account

-- The stored mirror after a whole sync that applies "accounts".
WITH merged AS (
    WITH mirror AS (SELECT * FROM account_mirror) SELECT * FROM {{merged_mirror}}
), pictured AS (
    WITH mirror AS (SELECT * FROM merged) SELECT * FROM {{mirror_with_avatars}}
), pruned AS (
    WITH mirror AS (SELECT * FROM pictured) SELECT * FROM {{mirror_with_deletions}}
), resolved AS (
    WITH mirror AS (SELECT * FROM pruned) SELECT * FROM {{mirror_with_managers}}
)
SELECT * FROM resolved

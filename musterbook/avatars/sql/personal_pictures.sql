SELECT url FROM avatar_payloads WHERE content IS NOT NULL
EXCEPT
SELECT url FROM {{matching_chunks}}

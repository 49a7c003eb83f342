-- The chunks of any payload that are in the placeholder or repeat an earlier one.
WITH chunks AS {{payload_fingerprints}}
SELECT
    *,
    digest IN (SELECT digest FROM chunks WHERE url = 'https://avatars.example/avatar/')
        AS in_placeholder
FROM chunks
QUALIFY in_placeholder OR chunk_no > min(chunk_no) OVER (PARTITION BY url, digest)

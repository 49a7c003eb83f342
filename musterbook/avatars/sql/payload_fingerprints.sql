WITH chunks AS (
    SELECT url, content, unnest(range((octet_length(content) + 4095) // 4096)) AS chunk_no
    FROM avatar_payloads
)
SELECT
    url,
    chunk_no::INTEGER AS chunk_no,
    md5(content[chunk_no * 4096 + 1:(chunk_no + 1) * 4096]) AS digest
FROM chunks

SELECT
    md5(content) AS digest,
    octet_length(content) AS bytes,
    count(DISTINCT url) AS urls,
    count(username) AS live_accounts
FROM avatar_payloads
LEFT JOIN {{avatar_urls}} USING (url)
WHERE octet_length(content) > 0
  AND content IS DISTINCT FROM
      (SELECT content FROM avatar_payloads WHERE url = 'https://avatars.example/avatar/')
GROUP BY ALL
HAVING urls >= 2

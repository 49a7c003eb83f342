SELECT username, url, content IS NOT NULL AS fetched
FROM {{avatar_urls}}
LEFT JOIN avatar_payloads USING (url)

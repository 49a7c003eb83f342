SELECT username, url, url IN {{personal_pictures}} AS has_gravatar
FROM {{avatar_urls}}
JOIN avatar_payloads USING (url)

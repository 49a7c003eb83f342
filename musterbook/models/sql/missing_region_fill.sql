WITH live AS (
    SELECT username, nullif(region, '') AS region, office, locale, country
    FROM account_mirror
    WHERE NOT is_deleted
), places AS (
    SELECT * FROM live UNPIVOT (place FOR basis IN (office, locale, country)) WHERE place <> ''
), votes AS (
    SELECT
        asker.username,
        basis,
        example.region AS predicted_region,
        count(*) AS support,
        count(*) / sum(count(*)) OVER (PARTITION BY asker.username, basis) AS confidence
    FROM places asker
    JOIN places example USING (basis, place)
    WHERE asker.region IS NULL AND example.region IS NOT NULL
    GROUP BY asker.username, basis, example.region
), best AS (
    SELECT DISTINCT ON (username) *
    FROM votes
    ORDER BY list_position(['office', 'locale', 'country'], basis), support DESC, predicted_region
)
SELECT username, basis, predicted_region, support, confidence
FROM live
LEFT JOIN best USING (username)
WHERE region IS NULL

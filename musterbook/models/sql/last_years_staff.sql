SELECT username, (left_on <= DATE '2024-03-30') IS TRUE AS has_left
FROM {{known_staff}}
WHERE created <= DATE '2023-03-30' AND (left_on IS NULL OR left_on > DATE '2023-03-30')

-- "mirror" with each manager DN resolved.
SELECT * REPLACE (
    coalesce(
        (SELECT min(h.username) FROM mirror h
         WHERE NOT h.is_deleted AND h.distinguishedname = m.managerdn),
        m.manager
    ) AS manager
)
FROM mirror m

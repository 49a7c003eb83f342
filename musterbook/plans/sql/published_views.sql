SELECT 'issues' AS view_name, * FROM {{issues_view}}
UNION ALL BY NAME
SELECT 'users' AS view_name, * FROM {{users_view}}
UNION ALL BY NAME
SELECT 'filters' AS view_name, * FROM {{filters_view}}

WITH entries AS (SELECT *, exported_at::DATE AS export_day FROM directory_feed)
SELECT * FROM {{parsed_entries}}

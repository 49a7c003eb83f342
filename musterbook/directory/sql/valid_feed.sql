SELECT * FROM {{parsed_feed}} WHERE reject_reason IS NULL

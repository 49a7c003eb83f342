SELECT * FROM {{stats_pivot}}
UNION ALL BY NAME
SELECT * FROM daily_stats WHERE stat_date <> DATE '2024-03-30'

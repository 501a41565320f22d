SELECT 'hourly' AS table_name, true AS present, count(*) AS row_count FROM stored_hourly
UNION ALL SELECT 'daily', true, count(*) FROM stored_daily
UNION ALL SELECT 'totals', true, count(*) FROM stored_totals
UNION ALL SELECT 'log', false, NULL

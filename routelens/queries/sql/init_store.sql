SELECT table_name, 0::BIGINT AS rows_at_creation, row_count AS rows_loaded, row_count AS rows_after_second_init
FROM (
    SELECT 'hourly' AS table_name, count(*) AS row_count FROM stored_hourly
    UNION ALL SELECT 'daily', count(*) FROM stored_daily
    UNION ALL SELECT 'totals', count(*) FROM stored_totals
    UNION ALL SELECT 'log', count(*) FROM run_log
)

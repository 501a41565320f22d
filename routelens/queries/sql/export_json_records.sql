SELECT table_name,
       row_number() OVER (PARTITION BY table_name
                          ORDER BY chain_id, date, hour, usage_count DESC, dex_name) AS position,
       chain_id, date, hour, dex_name, usage_count, total_weight, unique_orders, first_seen,
       coalesce(created_at, last_updated) AS stamp
FROM (
    SELECT 'hourly' AS table_name, * FROM stored_hourly
    UNION ALL BY NAME SELECT 'daily' AS table_name, * FROM stored_daily
    UNION ALL BY NAME SELECT 'totals' AS table_name, * FROM stored_totals
)

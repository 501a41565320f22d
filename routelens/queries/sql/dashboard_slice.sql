SELECT chain_id, bucket, dex_name, usage_count, total_weight, unique_orders
FROM (
    SELECT *, printf('%s %02d:00', date::VARCHAR, hour) AS bucket FROM stored_hourly WHERE date = '2025-02-14'
    UNION ALL BY NAME SELECT *, date::VARCHAR AS bucket FROM stored_daily WHERE date = '2025-02-14'
    UNION ALL BY NAME SELECT *, 'all' AS bucket FROM stored_totals
)
WHERE chain_id = 'bsc'

-- uses: hourly_usage, daily_share, totals_after_daily_run
SELECT chain_id, bucket, dex_name, usage_count, total_weight, unique_orders, percentage, first_seen
FROM (
    SELECT *, printf('%s %02d:00', date::VARCHAR, hour) AS bucket FROM hourly_usage WHERE date = '2025-03-16'
    UNION ALL BY NAME SELECT *, date::VARCHAR AS bucket FROM daily_share WHERE date = '2025-03-16'
    UNION ALL BY NAME SELECT *, 'all' AS bucket FROM totals_after_daily_run
)

-- uses: hourly_usage, daily_share, totals_after_daily_run
WITH stored AS (
    SELECT 'dex_usage_hourly' AS table_name, * FROM stored_hourly
    UNION ALL BY NAME SELECT 'dex_usage_daily' AS table_name, * FROM stored_daily
    UNION ALL BY NAME SELECT 'dex_usage_total' AS table_name, * FROM stored_totals
    UNION ALL BY NAME SELECT 'etl_run_log' AS table_name, chain_id, run_date AS date FROM run_log
), loaded AS (
    SELECT 'dex_usage_hourly' AS table_name, * FROM hourly_usage WHERE date = '2025-03-16'
    UNION ALL BY NAME SELECT 'dex_usage_daily' AS table_name, * FROM daily_share WHERE date = '2025-03-16'
    UNION ALL BY NAME SELECT 'dex_usage_total' AS table_name, * FROM totals_after_daily_run
)
SELECT stage, table_name, chain_id, coalesce(date::VARCHAR, 'all') AS bucket, count(*) AS row_count,
       sum(usage_count)::BIGINT AS usage_count,
       sum(total_weight)::BIGINT AS total_weight,
       sum(unique_orders)::BIGINT AS unique_orders
FROM (
    SELECT 'before' AS stage, * FROM stored
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM loaded
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM stored s ANTI JOIN loaded l
        ON s.table_name = l.table_name AND s.chain_id = l.chain_id AND s.date IS NOT DISTINCT FROM l.date
    UNION ALL BY NAME
    SELECT DISTINCT 'after' AS stage, 'etl_run_log' AS table_name, chain_id, DATE '2025-03-16' AS date FROM chain_config
)
GROUP BY ALL

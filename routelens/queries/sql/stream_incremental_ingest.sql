-- uses: hourly_usage, daily_share
SELECT chain_id, printf('%s %02d:00', date::VARCHAR, hour) AS bucket, dex_name,
       usage_count, total_weight, unique_orders, NULL AS percentage
FROM hourly_usage
UNION ALL
SELECT chain_id, date::VARCHAR, dex_name, usage_count, total_weight, unique_orders, percentage
FROM daily_share
UNION ALL
SELECT chain_id, 'all', dex_name,
       sum(usage_count)::BIGINT AS usage_count,
       sum(total_weight)::BIGINT AS total_weight,
       sum(unique_orders)::BIGINT AS unique_orders,
       (20000 * sum(usage_count) // nullif(sum(sum(usage_count)) OVER (PARTITION BY chain_id), 0) + 1)
           // 2 / 100 AS percentage
FROM daily_share
GROUP BY chain_id, dex_name

-- uses: daily_share
SELECT chain_id, dex_name,
       sum(usage_count)::BIGINT AS usage_count,
       sum(total_weight)::BIGINT AS total_weight,
       sum(unique_orders)::BIGINT AS unique_orders,
       (20000 * sum(usage_count) // nullif(sum(sum(usage_count)) OVER (PARTITION BY chain_id), 0) + 1)
           // 2 / 100 AS percentage,
       min(date) AS first_seen
FROM daily_share
WHERE date BETWEEN '2025-03-10' AND '2025-03-16'
GROUP BY chain_id, dex_name

SELECT chain_id, date, dex_name,
       sum(h.usage_count)::BIGINT AS hourly_count, d.usage_count AS daily_count,
       sum(h.total_weight)::BIGINT AS hourly_weight, d.total_weight AS daily_weight,
       CASE WHEN daily_count IS NULL THEN 'daily_missing'
            WHEN hourly_count IS NULL THEN 'hourly_missing'
            WHEN hourly_count <> daily_count THEN 'usage_differs'
            WHEN hourly_weight <> daily_weight THEN 'weight_differs'
            WHEN d.unique_orders < max(h.unique_orders) OR d.unique_orders > sum(h.unique_orders)
            THEN 'orders_impossible' END AS problem
FROM stored_hourly h FULL JOIN stored_daily d USING (chain_id, date, dex_name)
GROUP BY chain_id, date, dex_name, d.usage_count, d.total_weight, d.unique_orders
HAVING problem IS NOT NULL

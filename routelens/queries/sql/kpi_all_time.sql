SELECT chain_id,
       sum(usage_count)::BIGINT AS total_usage,
       sum(unique_orders)::BIGINT AS unique_orders,
       count(DISTINCT dex_name) AS active_dexes
FROM stored_totals
GROUP BY ALL

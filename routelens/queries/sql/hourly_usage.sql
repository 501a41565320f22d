-- uses: legs
SELECT chain_id, date, hour, dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders
FROM legs
GROUP BY ALL

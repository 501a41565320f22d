-- With integer division, the percentage is rounded half up without any floating-point error.
-- uses: legs
SELECT chain_id, date, dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders,
       (20000 * count(*) // sum(count(*)) OVER (PARTITION BY chain_id, date) + 1) // 2 / 100 AS percentage
FROM legs
GROUP BY chain_id, date, dex_name

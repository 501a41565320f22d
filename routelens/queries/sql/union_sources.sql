-- uses: all_legs
SELECT chain_id, date, dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders,
       count(*) FILTER (source = 'feed') AS feed_legs
FROM all_legs
WHERE configured
GROUP BY ALL

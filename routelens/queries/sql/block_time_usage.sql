-- uses: legs
SELECT grain, chain_id, date_trunc(grain, time) AS bucket_start, dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM legs WHERE time IS NOT NULL)
GROUP BY ALL

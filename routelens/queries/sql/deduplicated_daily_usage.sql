-- uses: legs
SELECT chain_id, date, dex_name,
       count(*) FILTER (first_copy) AS usage_count,
       coalesce(sum(weight) FILTER (first_copy), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders,
       count(*) FILTER (NOT first_copy) AS repeat_legs
FROM legs
GROUP BY ALL

-- Daily usage from the Parquet source, on configured and unconfigured chains.
-- uses: all_legs
SELECT chain_id, configured, date, dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders
FROM all_legs
WHERE source = 'parquet'
GROUP BY ALL

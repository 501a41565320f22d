-- uses: daily_share
SELECT chain_id, dex_name,
       sum(usage_count)::BIGINT AS usage_count,
       sum(total_weight)::BIGINT AS total_weight,
       sum(unique_orders)::BIGINT AS unique_orders,
       (20000 * sum(usage_count) // nullif(sum(sum(usage_count)) OVER (PARTITION BY chain_id), 0) + 1)
           // 2 / 100 AS percentage,
       min(coalesce(date, first_seen)) AS first_seen,
       CASE count(date) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT * FROM stored_totals
    UNION ALL BY NAME SELECT * FROM daily_share
)
GROUP BY chain_id, dex_name

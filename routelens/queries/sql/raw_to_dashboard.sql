-- uses: daily_share, initial_backfill
SELECT chain_id, coalesce(date::VARCHAR, 'all') AS selection,
       sum(usage_count)::BIGINT AS total_usage,
       sum(unique_orders)::BIGINT AS unique_orders,
       count(*) AS active_dexes,
       first(dex_name ORDER BY usage_count DESC, dex_name) AS top_dex,
       max(usage_count) AS top_usage
FROM (
    SELECT * FROM daily_share WHERE date BETWEEN '2025-03-10' AND '2025-03-16'
    UNION ALL BY NAME SELECT * FROM initial_backfill
)
GROUP BY ALL

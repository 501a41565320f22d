-- uses: hourly_usage, daily_share
WITH loaded AS (
    SELECT chain_id, date, hour, dex_name, [usage_count, total_weight, unique_orders] AS incoming FROM hourly_usage
    UNION ALL SELECT chain_id, date, -1, dex_name, [usage_count, total_weight, unique_orders] FROM daily_share
), stored AS (
    SELECT chain_id, date, hour, dex_name, [usage_count, total_weight, unique_orders] AS present FROM stored_hourly
    UNION ALL SELECT chain_id, date, -1, dex_name, [usage_count, total_weight, unique_orders] FROM stored_daily
)
SELECT chain_id, date,
       count(incoming) AS records,
       count(*) FILTER (present IS NULL) AS added,
       count(*) FILTER (present <> incoming) AS changed,
       count(*) FILTER (incoming IS NULL) AS removed
FROM loaded FULL JOIN stored USING (chain_id, date, hour, dex_name)
GROUP BY ALL
HAVING records > 0

-- uses: kpi_by_date, usage_distribution, top_venues
SELECT *
FROM (
    SELECT chain_id, date::VARCHAR AS selection, 'kpi' AS panel, date::VARCHAR AS bucket,
           unnest(['total_usage', 'unique_orders', 'active_dexes']) AS label,
           unnest([total_usage, unique_orders, active_dexes])::DOUBLE AS value
    FROM kpi_by_date
    UNION ALL SELECT chain_id, date::VARCHAR, 'daily', date::VARCHAR, dex_name, usage_count FROM stored_daily
    UNION ALL
    SELECT chain_id, date::VARCHAR, 'daily_percent', date::VARCHAR, dex_name,
           usage_count / nullif(sum(usage_count) OVER (PARTITION BY chain_id, date), 0) * 100
    FROM stored_daily
    UNION ALL
    SELECT chain_id, date::VARCHAR, 'hourly', printf('%s %02d:00', date::VARCHAR, hour), dex_name,
           coalesce(usage_count, 0)
    FROM (SELECT DISTINCT chain_id, date, hour FROM stored_hourly WHERE date IN (SELECT date FROM stored_daily))
    JOIN (SELECT DISTINCT chain_id, date, dex_name FROM stored_hourly) USING (chain_id, date)
    LEFT JOIN stored_hourly USING (chain_id, date, hour, dex_name)
    UNION ALL SELECT chain_id, 'all', 'distribution', 'all', dex_name, share FROM usage_distribution
    UNION ALL SELECT chain_id, 'all', 'top', 'all', dex_name, usage_count FROM top_venues
)
WHERE chain_id IN (SELECT chain_id FROM chain_config)

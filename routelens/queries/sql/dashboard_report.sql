-- uses: kpi_all_time, daily_series, daily_share_series, hourly_series, usage_distribution, top_venues
SELECT *
FROM (
    SELECT chain_id, 'kpi' AS panel, 'all' AS bucket,
           unnest(['total_usage', 'unique_orders', 'active_dexes']) AS label,
           unnest([total_usage, unique_orders, active_dexes])::DOUBLE AS value
    FROM kpi_all_time
    UNION ALL SELECT chain_id, 'daily', date::VARCHAR, dex_name, usage_count FROM daily_series
    UNION ALL SELECT chain_id, 'daily_percent', date::VARCHAR, dex_name, share FROM daily_share_series
    UNION ALL SELECT chain_id, 'hourly', bucket, dex_name, usage_count FROM hourly_series
    UNION ALL SELECT chain_id, 'distribution', 'all', dex_name, share FROM usage_distribution
    UNION ALL SELECT chain_id, 'top', 'all', dex_name, usage_count FROM top_venues
)
WHERE chain_id IN (SELECT chain_id FROM chain_config)

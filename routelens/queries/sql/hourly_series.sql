SELECT chain_id, printf('%s %02d:00', date::VARCHAR, hour) AS bucket, dex_name, coalesce(usage_count, 0) AS usage_count
FROM (SELECT DISTINCT chain_id, date, hour FROM stored_hourly)
JOIN (SELECT DISTINCT chain_id, dex_name FROM stored_hourly) USING (chain_id)
LEFT JOIN stored_hourly USING (chain_id, date, hour, dex_name)

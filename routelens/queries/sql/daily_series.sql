SELECT chain_id, date, dex_name, coalesce(usage_count, 0) AS usage_count
FROM (SELECT DISTINCT chain_id, date FROM stored_daily)
JOIN (SELECT DISTINCT chain_id, dex_name FROM stored_daily) USING (chain_id)
LEFT JOIN stored_daily USING (chain_id, date, dex_name)

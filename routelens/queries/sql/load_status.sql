WITH hourly AS (SELECT chain_id, date, count(*) AS records, sum(usage_count) AS legs FROM stored_hourly GROUP BY ALL),
     daily AS (SELECT chain_id, date, count(*) AS records, sum(usage_count) AS legs FROM stored_daily GROUP BY ALL),
     totals AS (SELECT chain_id, sum(usage_count) AS legs FROM stored_totals GROUP BY ALL),
     outcomes AS (SELECT chain_id, run_date AS date, arg_max(status, run_id) AS status FROM run_log GROUP BY ALL)
SELECT chain_id, date,
       coalesce(hourly.records, 0) AS hourly_rows, coalesce(daily.records, 0) AS daily_rows,
       coalesce(hourly.legs, 0)::BIGINT AS hourly_legs, coalesce(daily.legs, 0)::BIGINT AS daily_legs,
       coalesce(totals.legs, 0)::BIGINT AS chain_total, status
FROM (SELECT DISTINCT chain_id, DATE '2025-03-16' - unnest(range(30))::INT AS date FROM chain_config)
LEFT JOIN hourly USING (chain_id, date)
LEFT JOIN daily USING (chain_id, date)
LEFT JOIN totals USING (chain_id)
LEFT JOIN outcomes USING (chain_id, date)

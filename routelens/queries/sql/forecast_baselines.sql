-- The part of venue_usage_forecast that doesn't depend on the model.
WITH training AS (
    SELECT *, count(DISTINCT date) OVER (PARTITION BY chain_id) AS days FROM stored_daily WHERE date <= '2025-02-23'
), baselines AS (
    SELECT chain_id, dex_name, DATE '2025-02-24' + unnest(range(7))::INT AS date, sum(usage_count) / days AS baseline
    FROM training
    GROUP BY chain_id, dex_name, days
)
SELECT chain_id, dex_name, date, coalesce(usage_count, 0) AS actual, baseline
FROM baselines LEFT JOIN stored_daily USING (chain_id, dex_name, date)

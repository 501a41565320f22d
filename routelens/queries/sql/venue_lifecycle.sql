-- uses: daily_series
WITH days AS (
    SELECT chain_id, dex_name, date, stored.usage_count IS NOT NULL AS active,
           row_number() OVER (PARTITION BY chain_id, dex_name ORDER BY date)
               - row_number() OVER (PARTITION BY chain_id, dex_name, active ORDER BY date) AS stretch
    FROM daily_series LEFT JOIN stored_daily stored USING (chain_id, date, dex_name)
), stretches AS (
    SELECT chain_id, dex_name, active, min(date) AS starts, max(date) AS ends, count(*) AS length,
           lag(active) OVER in_time IS NULL AS is_first, lead(active) OVER in_time IS NULL AS is_last
    FROM days
    GROUP BY chain_id, dex_name, active, stretch
    WINDOW in_time AS (PARTITION BY chain_id, dex_name ORDER BY min(date))
)
SELECT chain_id, dex_name,
       min(starts) FILTER (active) AS first_date,
       max(ends) FILTER (active) AS last_date,
       (sum(length) FILTER (active))::BIGINT AS active_days,
       max(length) FILTER (active) AS longest_streak,
       coalesce(max(length) FILTER (NOT (active OR is_first OR is_last)), 0) AS longest_pause,
       coalesce(max(length) FILTER (NOT active AND is_last), 0) AS idle_days
FROM stretches
GROUP BY ALL

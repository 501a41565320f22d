SELECT chain_id, date, dex_name,
       (sum(usage_count) OVER (venue RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS usage_7d,
       (sum(usage_count) OVER (venue RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS usage_30d,
       usage_7d / nullif(sum(usage_count) OVER (whole_chain RANGE INTERVAL 6 DAYS PRECEDING), 0) * 100 AS share_7d,
       usage_30d / nullif(sum(usage_count) OVER (whole_chain RANGE INTERVAL 29 DAYS PRECEDING), 0) * 100 AS share_30d
FROM stored_daily
WINDOW venue AS (PARTITION BY chain_id, dex_name ORDER BY date), whole_chain AS (PARTITION BY chain_id ORDER BY date)

-- uses: daily_series
SELECT chain_id, date, dex_name,
       usage_count / nullif(sum(usage_count) OVER (PARTITION BY chain_id, date), 0) * 100 AS share
FROM daily_series

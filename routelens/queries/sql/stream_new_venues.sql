-- uses: legs
SELECT chain_id, dex_name, min(printf('%s %02d:00', date::VARCHAR, hour)) AS first_bucket, count(*) AS usage_count
FROM legs ANTI JOIN stored_totals USING (chain_id, dex_name)
GROUP BY ALL

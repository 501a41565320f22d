-- uses: hourly_usage
SELECT *, true AS fresh FROM hourly_usage
UNION ALL
SELECT * EXCLUDE (created_at), false FROM stored_hourly ANTI JOIN hourly_usage USING (chain_id, date)

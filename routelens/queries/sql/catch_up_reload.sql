-- uses: daily_share, reload_plan
WITH reloaded AS (SELECT * EXCLUDE (percentage) FROM daily_share SEMI JOIN reload_plan USING (chain_id, date))
SELECT *, true AS reloaded FROM reloaded
UNION ALL
SELECT * EXCLUDE (created_at), false FROM stored_daily ANTI JOIN reloaded USING (chain_id, date)

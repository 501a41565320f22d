-- uses: rebuild_totals
SELECT chain_id, dex_name,
       coalesce(t.usage_count, 0) - coalesce(d.usage_count, 0) AS usage_drift,
       coalesce(t.total_weight, 0) - coalesce(d.total_weight, 0) AS weight_drift,
       coalesce(t.unique_orders, 0) - coalesce(d.unique_orders, 0) AS orders_drift,
       CASE WHEN t.usage_count IS NULL THEN 'no_total'
            WHEN d.usage_count IS NULL THEN 'no_daily'
            WHEN usage_drift > 0 THEN 'over'
            WHEN usage_drift < 0 THEN 'under'
            WHEN weight_drift <> 0 OR orders_drift <> 0 THEN 'other_drift'
            ELSE 'equal' END AS finding,
       coalesce(t.first_seen > d.first_seen, false) AS first_seen_late
FROM stored_totals t FULL JOIN rebuild_totals d USING (chain_id, dex_name)
